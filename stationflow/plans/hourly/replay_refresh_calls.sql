WITH covered AS (
    SELECT *, coalesce(inserted_at <= called_at, true) AS is_seen
    FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket FROM readings)
    JOIN refresh_calls
        ON coalesce(window_start <= hour_bucket, true)
        AND coalesce(hour_bucket + INTERVAL 1 HOUR <= window_end, true)
    QUALIFY rank() OVER (PARTITION BY hour_bucket ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT hour_bucket, location_id, call_id, avg(COLUMNS('_10$')) FILTER (is_seen),
    NOT bool_and(is_seen) AS is_stale
FROM covered
GROUP BY hour_bucket, location_id, call_id
HAVING bool_or(is_seen)
