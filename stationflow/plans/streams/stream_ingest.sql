-- uses: strictly_loaded
SELECT x_coordinate, y_coordinate, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket,
    avg(COLUMNS('_10$'))
FROM strictly_loaded
WHERE observed_at >= '2025-01-20 07:00:00Z' AND observed_at < '2025-02-19 18:00:00Z'
GROUP BY ALL
