-- uses: document_cells, document_parameters, document_times
-- Every response with its first fault, its soundness, its point and its identifier.
WITH shapes AS (
    SELECT response_id, count(n_cells) AS n_arrays, bool_or(n_cells <> n_times) AS mismatch
    FROM document_parameters
    WHERE is_measure
    GROUP BY ALL
),
contents AS (
    SELECT response_id,
        max(number) FILTER (NOT is_parameter AND name = 'x' AND pos = 0 AND isfinite(number)) AS x,
        max(number) FILTER (NOT is_parameter AND name = 'y' AND pos = 0 AND isfinite(number)) AS y,
        bool_or(number IS NULL AND name IN (SELECT name FROM measure_order)) AS bad_cell
    FROM document_cells
    GROUP BY response_id
),
bad_times AS (
    SELECT DISTINCT response_id, true AS bad_time FROM document_times WHERE observed_at IS NULL
)
SELECT response_id, responses.received_at, identifier, x AS x_coordinate, y AS y_coordinate,
    len(times) AS n_times,
    document_bodies.body IS NOT NULL AS is_document,
    CASE
        WHEN http_status IS NULL OR http_status >= 300 THEN 'http_error'
        WHEN NOT is_document THEN 'not_json'
        WHEN times IS NULL OR coalesce(n_arrays, 0) < 8 THEN 'missing_array'
        WHEN mismatch THEN 'length_mismatch'
        WHEN bad_time OR bad_cell THEN 'bad_record'
        WHEN x IS NULL OR y IS NULL THEN 'bad_point'
        WHEN identifier IS NULL THEN 'no_identifier'
    END AS fault,
    coalesce(n_arrays = 8 AND NOT mismatch AND x IS NOT NULL AND y IS NOT NULL, false) AS is_sound
FROM responses
LEFT JOIN document_bodies USING (response_id)
LEFT JOIN shapes USING (response_id)
LEFT JOIN contents USING (response_id)
LEFT JOIN bad_times USING (response_id)
