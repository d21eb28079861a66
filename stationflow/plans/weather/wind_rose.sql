-- uses: plausible_readings
SELECT location_id,
    if(direction = 0 OR wind = 0, -1, (floor((direction + 15) / 30) % 12 + 12) % 12)::INTEGER
        AS sector,
    count(*) AS n_readings, count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share,
    avg(wind) AS mean_wind, max(wind) AS max_wind
FROM plausible_readings
WHERE wind IS NOT NULL AND direction IS NOT NULL
GROUP BY location_id, sector
