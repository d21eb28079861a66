-- uses: measurements, plausible_hours
SELECT farm_id, hour_bucket,
    count(*) AS n_turbines, sum(energy) AS energy_kwh, avg(wind) AS mean_wind
FROM (
    SELECT turbine_id, time_bucket(INTERVAL 1 HOUR, measured_at) AS hour_bucket,
        avg(power_kw) AS energy
    FROM measurements
    GROUP BY ALL
)
JOIN turbines USING (turbine_id)
LEFT JOIN plausible_hours USING (location_id, hour_bucket)
WHERE farm_id IS NOT NULL
GROUP BY ALL
