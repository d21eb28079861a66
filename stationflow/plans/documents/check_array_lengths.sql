-- uses: document_parameters
WITH required AS (
    SELECT response_id, len(times) AS n_times, name, place FROM document_bodies, measure_order
)
SELECT response_id, required.n_times,
    concat_ws(
        ',',
        if(required.n_times IS NULL, 't', NULL),
        string_agg(name, ',' ORDER BY place) FILTER (n_cells IS NULL)
    ) AS missing_arrays,
    coalesce(
        string_agg(name, ',' ORDER BY place) FILTER (n_cells <> required.n_times), ''
    ) AS wrong_lengths
FROM required
LEFT JOIN document_parameters USING (response_id, name)
GROUP BY response_id, required.n_times
HAVING missing_arrays <> '' OR wrong_lengths <> ''
