SELECT *
FROM readings
WHERE observed_at >= '2025-02-16 18:00:00Z' AND observed_at < '2025-02-18 06:00:00Z'
