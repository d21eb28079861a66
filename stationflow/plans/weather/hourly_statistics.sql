-- uses: reading_cells
SELECT location_id, hour_bucket, measure_name, count(*) AS n_values,
    min(value) AS min_value, max(value) AS max_value,
    median(value) AS median_value, stddev_samp(value) AS stddev_value,
    arg_min(value, observed_at) AS opening_value, arg_max(value, observed_at) AS closing_value
FROM reading_cells
WHERE isfinite(value)
GROUP BY ALL
