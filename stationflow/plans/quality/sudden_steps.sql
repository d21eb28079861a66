-- uses: reading_cells
SELECT location_id, measure_name, observed_at,
    lag(observed_at) OVER series AS previous_at, value - lag(value) OVER series AS step_size
FROM reading_cells
WHERE isfinite(value) AND isfinite(max_step)
WINDOW series AS (PARTITION BY location_id, measure_name ORDER BY observed_at)
QUALIFY abs(step_size) > max_step AND previous_at >= observed_at - INTERVAL 10 MINUTE
