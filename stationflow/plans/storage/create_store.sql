SELECT (observed_at AT TIME ZONE 'UTC')::DATE AS obs_day,
    count(*) AS n_readings, count(DISTINCT location_id) AS n_locations,
    min(observed_at) AS first_at, max(observed_at) AS last_at
FROM readings
GROUP BY ALL
