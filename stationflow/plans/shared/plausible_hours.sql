-- uses: plausible_readings
SELECT location_id, hour_bucket, avg(wind) AS wind, avg(temperature) AS temperature
FROM plausible_readings
GROUP BY ALL
