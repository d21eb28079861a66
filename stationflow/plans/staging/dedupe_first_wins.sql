-- uses: keyed_rows
SELECT observed_at, location_id, batch_id, pos, COLUMNS('_10$'),
    count(*) OVER (PARTITION BY observed_at, location_id) AS n_offered
FROM keyed_rows
QUALIFY row_number() OVER (PARTITION BY observed_at, location_id ORDER BY batch_id, pos) = 1
