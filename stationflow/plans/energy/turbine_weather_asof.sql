-- uses: measurements
SELECT turbine_id, measured_at, power_kw, turbines.location_id,
    observed_at, dd_10, ff_10m_10, p_nap_msl_10, t_dryb_10
FROM measurements
LEFT JOIN turbines USING (turbine_id)
LEFT JOIN readings
    ON readings.location_id = turbines.location_id
    AND observed_at BETWEEN measured_at - INTERVAL 30 MINUTE AND measured_at
QUALIFY row_number() OVER (PARTITION BY turbine_id, measured_at ORDER BY observed_at DESC) = 1
