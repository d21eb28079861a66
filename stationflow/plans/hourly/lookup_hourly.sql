-- uses: hourly_averages
SELECT location_id, hour_bucket, COLUMNS('_10$')
FROM hourly_averages SEMI JOIN turbines USING (location_id)
WHERE hour_bucket >= '2025-02-17 00:00:00Z' AND hour_bucket < '2025-02-18 00:00:00Z'
