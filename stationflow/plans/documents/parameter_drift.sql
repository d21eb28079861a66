-- uses: document_cells, document_parameters
WITH days AS (
    SELECT response_id, (received_at AT TIME ZONE 'UTC')::DATE AS received_day,
        count(*) OVER (PARTITION BY received_day) AS n_that_day
    FROM document_bodies
),
bad AS (
    SELECT response_id, name, count(*) AS n_bad
    FROM document_cells
    WHERE is_parameter AND number IS NULL
    GROUP BY ALL
)
SELECT received_day, name AS parameter_name, is_measure,
    count(*) AS n_documents,
    max(n_that_day) - count(*) AS n_absent,
    count(*) FILTER (n_cells IS NULL OR n_cells <> n_times) AS n_misshapen,
    coalesce(sum(n_cells), 0)::BIGINT AS n_cells,
    coalesce(sum(n_bad), 0)::BIGINT AS n_bad_cells
FROM document_parameters
JOIN days USING (response_id)
LEFT JOIN bad USING (response_id, name)
GROUP BY ALL
