-- One row per reading and measure, with whether its value is plausible.
SELECT location_id, observed_at, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket,
    measure_name, value, max_step,
    coalesce(value < min_value AND NOT isnan(min_value), false) AS is_low,
    coalesce(value > max_value AND NOT isnan(max_value), false) AS is_high,
    isfinite(value) AND NOT is_low AND NOT is_high AS is_plausible
FROM (
    FROM readings
    UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS('_10$')))
)
LEFT JOIN measure_limits USING (measure_name)
