-- uses: meter_hours, plausible_hours
WITH fitted AS (
    SELECT *,
        regr_intercept(usage_kwh, temperature) OVER meter AS kwh_at_zero,
        regr_slope(usage_kwh, temperature) OVER meter AS kwh_per_degree
    FROM meter_hours JOIN plausible_hours USING (location_id, hour_bucket)
    WHERE temperature IS NOT NULL
    WINDOW meter AS (PARTITION BY meter_id)
)
SELECT meter_id, count(*) AS n_hours, kwh_at_zero, kwh_per_degree,
    sqrt(avg(pow(usage_kwh - kwh_at_zero - kwh_per_degree * temperature, 2))) AS rmse_kwh
FROM fitted
GROUP BY meter_id, kwh_at_zero, kwh_per_degree
HAVING n_hours >= 24 AND max(temperature) - min(temperature) > 0.000001
