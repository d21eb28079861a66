-- uses: plausible_readings
SELECT location_id, hour_bucket, avg(COLUMNS(['wind', 'pressure', 'temperature']))
FROM plausible_readings
WHERE wind IS NOT NULL AND pressure IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
