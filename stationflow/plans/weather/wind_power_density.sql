-- uses: plausible_readings
SELECT location_id, hour_bucket, count(*) AS n_readings,
    avg(density) AS air_density, avg(density / 2 * wind * wind * wind) AS power_density
FROM (
    SELECT *, 100 * pressure / (287.05 * (temperature + 273.15)) AS density
    FROM plausible_readings
)
WHERE wind IS NOT NULL AND pressure IS NOT NULL AND temperature > -273.15
GROUP BY ALL
