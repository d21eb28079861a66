WITH runs AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2025-02-20 00:50:00', TIMESTAMP '2025-02-20 02:00:00', INTERVAL 10 MINUTE
    )) AS clock
),
seen AS (
    SELECT clock AT TIME ZONE 'UTC' AS refreshed_at, location_id, hour_bucket,
        count(*) AS n_readings, avg(COLUMNS('_10$'))
    FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket FROM readings)
    JOIN runs
        ON hour_bucket AT TIME ZONE 'UTC'
            BETWEEN clock - INTERVAL 1 MONTH AND clock - INTERVAL 13 HOUR
    WHERE coalesce(inserted_at AT TIME ZONE 'UTC', clock) <= clock
    GROUP BY ALL
)
SELECT refreshed_at, location_id, hour_bucket,
    if(row_number() OVER in_order = 1, 'added', 'revised') AS change_kind,
    n_readings, COLUMNS('_10$')
FROM seen
WINDOW in_order AS (PARTITION BY location_id, hour_bucket ORDER BY refreshed_at)
QUALIFY n_readings > lag(n_readings, 1, 0) OVER in_order
