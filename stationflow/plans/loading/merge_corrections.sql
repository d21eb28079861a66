-- uses: keyed_rows
WITH stored AS (SELECT * EXCLUDE (inserted_at) FROM readings),
changed AS (
    SELECT observed_at, location_id, COLUMNS('_10$')
    FROM keyed_rows SEMI JOIN locations USING (location_id)
    QUALIFY row_number() OVER (
        PARTITION BY observed_at, location_id ORDER BY batch_id DESC, pos DESC
    ) = 1
    EXCEPT
    FROM stored
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN changed USING (observed_at, location_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN stored USING (observed_at, location_id)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (observed_at, location_id)
