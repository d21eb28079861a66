SELECT meter_id, location_id, time_bucket(INTERVAL 1 HOUR, period_start) AS hour_bucket,
    sum(usage_kwh) AS usage_kwh
FROM (
    FROM meter_readings
    WHERE location_id IS NOT NULL AND period_start IS NOT NULL AND isfinite(usage_kwh)
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, period_start ORDER BY usage_kwh DESC, location_id
    ) = 1
)
GROUP BY ALL
