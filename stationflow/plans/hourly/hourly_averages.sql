SELECT time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket, location_id, avg(COLUMNS('_10$'))
FROM readings
GROUP BY ALL
