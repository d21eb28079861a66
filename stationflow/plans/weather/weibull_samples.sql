-- uses: plausible_readings
SELECT location_id, list(wind) AS speeds
FROM plausible_readings
WHERE wind > 0
GROUP BY location_id
HAVING count(*) >= 100 AND min(wind) < max(wind)
