-- uses: meter_hours, plausible_hours
SELECT location_id, hour_bucket,
    count(*) AS n_meters, sum(usage_kwh) AS usage_kwh, temperature, wind
FROM meter_hours
LEFT JOIN plausible_hours USING (location_id, hour_bucket)
GROUP BY ALL
