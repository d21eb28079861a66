-- uses: plausible_readings
SELECT location_id, (observed_at AT TIME ZONE 'UTC')::DATE AS obs_day, count(*) AS n_readings,
    avg(wind) AS mean_wind, avg(pressure) AS mean_pressure, avg(temperature) AS mean_temperature,
    min(lowest) AS min_temperature, max(highest) AS max_temperature, max(gust) AS max_gust,
    first(observed_at ORDER BY gust DESC, observed_at) FILTER (gust IS NOT NULL) AS max_gust_at
FROM plausible_readings
GROUP BY ALL
