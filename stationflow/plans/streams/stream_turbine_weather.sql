SELECT DISTINCT turbine_id, measured_at, power_kw, observed_at, ff_10m_10, p_nap_msl_10, t_dryb_10
FROM turbine_output
JOIN turbines USING (turbine_id)
JOIN readings USING (location_id)
WHERE isfinite(power_kw)
    AND observed_at <= measured_at AND observed_at > measured_at - INTERVAL 10 MINUTE
