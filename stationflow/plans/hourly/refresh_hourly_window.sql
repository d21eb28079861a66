-- uses: hourly_averages
SELECT *
FROM hourly_averages
WHERE hour_bucket >= '2025-02-01 00:00:00Z' AND hour_bucket < '2025-02-19 00:00:00Z'
