WITH runs (clock) AS (
    VALUES (TIMESTAMP '2025-02-15 06:30:00'), ('2025-02-20 06:50:00'), ('2025-02-20 07:00:00')
),
covered AS (
    SELECT *, (
        SELECT max(clock) AT TIME ZONE 'UTC'
        FROM runs
        WHERE hour_bucket AT TIME ZONE 'UTC'
            BETWEEN clock - INTERVAL 1 MONTH AND clock - INTERVAL 13 HOUR
    ) AS run_at
    FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket FROM readings)
)
SELECT hour_bucket, location_id, avg(COLUMNS('_10$')), run_at AS refreshed_at
FROM covered
WHERE coalesce(inserted_at, run_at) <= run_at
GROUP BY ALL
