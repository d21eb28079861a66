-- uses: reading_cells
WITH predicted AS (
    SELECT location_id, measure_name, value, time_bucket(INTERVAL 1 HOUR, valid_at) AS hour_bucket,
        ((epoch_us(valid_at) - epoch_us(issued_at)) // 21600000000 * 6)::INT AS lead_hours
    FROM (
        FROM (SELECT DISTINCT * FROM weather_forecasts WHERE valid_at >= issued_at)
        UNPIVOT (value FOR measure_name IN (COLUMNS('_10$')))
    )
    LEFT JOIN measure_limits USING (measure_name)
    WHERE isfinite(value)
        AND NOT coalesce(value < min_value AND NOT isnan(min_value), false)
        AND NOT coalesce(value > max_value AND NOT isnan(max_value), false)
),
observed AS (
    SELECT location_id, measure_name, hour_bucket, avg(value) AS mean
    FROM reading_cells
    WHERE is_plausible
    GROUP BY ALL
)
SELECT location_id, measure_name, lead_hours, count(*) AS n_pairs, avg(value - mean) AS mean_error,
    avg(abs(value - mean)) AS mean_abs_error, sqrt(avg((value - mean) ** 2)) AS rms_error
FROM predicted
JOIN observed USING (location_id, measure_name, hour_bucket)
GROUP BY ALL
