-- uses: distances, hourly_conditions
SELECT id AS turbine_id, hour_bucket, count(*) AS n_stations,
    sum(weight * wind) / sum(weight) AS wind,
    sum(weight * pressure) / sum(weight) AS pressure,
    sum(weight * temperature) / sum(weight) AS temperature
FROM (SELECT *, 1 / pow(greatest(distance_km, 0.1), 2) AS weight FROM distances)
JOIN hourly_conditions USING (location_id)
WHERE kind = 'turbine' AND distance_km <= 50
GROUP BY ALL
