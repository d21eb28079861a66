-- uses: measurements, plausible_readings
SELECT turbine_id, floor(2 * wind)::BIGINT AS wind_bin, count(*) AS n_measurements,
    avg(wind) AS mean_wind, avg(power_kw) AS mean_kw,
    avg(power_kw / rated_kw) FILTER (isfinite(rated_kw) AND rated_kw > 0) AS load_factor
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, measured_at) AS observed_at FROM measurements)
JOIN turbines USING (turbine_id)
JOIN plausible_readings USING (location_id, observed_at)
WHERE is_running AND wind IS NOT NULL
GROUP BY ALL
