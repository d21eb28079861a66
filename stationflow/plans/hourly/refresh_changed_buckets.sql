SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket, location_id, avg(COLUMNS('_10$')),
    bool_or(is_new) AS recomputed
FROM (SELECT *, coalesce(inserted_at > '2025-02-18 12:00:00Z', false) AS is_new FROM readings)
WHERE NOT is_new OR (observed_at >= '2025-02-01 00:00:00Z' AND observed_at < '2025-02-19 00:00:00Z')
GROUP BY ALL
