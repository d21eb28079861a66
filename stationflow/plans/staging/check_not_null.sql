SELECT batch_id, count(*) AS n_rows,
    count(*) FILTER (observed_at IS NULL) AS n_null_time,
    count(*) FILTER (location_id IS NULL) AS n_null_location,
    min(pos) FILTER (observed_at IS NULL OR location_id IS NULL) AS first_pos
FROM (SELECT DISTINCT * FROM staged_readings)
GROUP BY batch_id
HAVING first_pos IS NOT NULL
