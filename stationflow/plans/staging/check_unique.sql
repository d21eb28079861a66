-- uses: keyed_rows
SELECT observed_at, location_id, count(batch_id) AS n_staged,
    bool_or(batch_id IS NULL) AS is_stored,
    count(DISTINCT [*COLUMNS('_10$')]) AS n_versions
FROM (FROM keyed_rows UNION ALL BY NAME FROM readings)
GROUP BY observed_at, location_id
HAVING count(*) > 1
