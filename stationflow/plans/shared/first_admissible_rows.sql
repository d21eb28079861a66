-- uses: keyed_rows
SELECT *
FROM keyed_rows SEMI JOIN locations USING (location_id)
QUALIFY row_number() OVER (PARTITION BY observed_at, location_id ORDER BY batch_id, pos) = 1
