-- The days after a compaction, where each is small enough for one file.
SELECT (observed_at AT TIME ZONE 'UTC')::DATE AS obs_day, obs_day < DATE '2025-02-20' AS is_closed,
    count(*) AS n_readings, count(DISTINCT location_id) AS n_locations,
    count(DISTINCT [(inserted_at AT TIME ZONE 'UTC')::DATE]) AS files_before,
    if(is_closed, 1, files_before) AS files_after
FROM readings
GROUP BY obs_day
