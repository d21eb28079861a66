-- uses: document_bodies, measure_order
-- Each parameter of each document, with the length of its cells if they are an array.
SELECT response_id, n_times, parameter.key AS name,
    parameter.key IN (SELECT name FROM measure_order) AS is_measure,
    CASE WHEN json_type(parameter.value, '$.values') = 'ARRAY'
        THEN json_array_length(parameter.value, '$.values')::BIGINT END AS n_cells
FROM (
    SELECT response_id, len(times) AS n_times, unnest(map_entries(parameters)) AS parameter
    FROM document_bodies
)
