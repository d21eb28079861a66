-- uses: measurements, plausible_readings
SELECT turbine_id, measured_at, power_kw, rated_kw, power_kw / rated_kw AS load, floor(wind) AS bin
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, measured_at) AS observed_at FROM measurements)
JOIN turbines USING (turbine_id)
JOIN plausible_readings USING (location_id, observed_at)
WHERE is_running AND isfinite(rated_kw) AND rated_kw > 0 AND wind IS NOT NULL
