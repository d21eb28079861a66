-- uses: strictly_loaded
SELECT x_coordinate, y_coordinate, (observed_at AT TIME ZONE 'UTC')::DATE AS obs_day,
    count(*) AS n_readings, count(response_id) AS n_inserted
FROM strictly_loaded
GROUP BY ALL
