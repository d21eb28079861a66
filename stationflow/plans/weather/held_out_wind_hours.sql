-- uses: plausible_hours
SELECT location_id, now.hour_bucket, now.wind AS actual_wind, past.wind AS previous_wind
FROM plausible_hours AS now
JOIN plausible_hours AS past USING (location_id)
WHERE now.hour_bucket = past.hour_bucket + INTERVAL 1 HOUR
    AND now.hour_bucket >= '2025-02-19 00:00:00Z' AND now.wind IS NOT NULL AND past.wind IS NOT NULL
