SELECT turbine_id, measured_at, max(power_kw) AS power_kw,
    bool_and(coalesce(lower(trim(run_state, ' ')) = 'running', false)) AS is_running
FROM turbine_output
WHERE measured_at IS NOT NULL AND isfinite(power_kw)
GROUP BY ALL
