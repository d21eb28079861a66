-- uses: explode_observations, fetch_coverages, placed_readings
WITH runs AS (
    SELECT request_id, station_code, response_id, n_times,
        response_id IS NOT NULL AND fault IS NULL AS succeeded
    FROM requests
    JOIN fetch_coverages USING (request_id)
    LEFT JOIN judged_responses USING (response_id)
    WHERE start_datetime = '2025-02-17T00:00:00Z' AND station_code <> ''
),
added AS (
    SELECT min(request_id) AS request_id
    FROM runs
    JOIN explode_observations USING (response_id)
    ANTI JOIN placed_readings USING (x_coordinate, y_coordinate, observed_at)
    WHERE succeeded
    GROUP BY x_coordinate, y_coordinate, observed_at
)
SELECT station_code, count(*) AS n_runs, count(*) FILTER (NOT succeeded) AS n_failed,
    coalesce(sum(n_times) FILTER (succeeded), 0)::BIGINT AS n_collected,
    coalesce(sum(n_added), 0)::BIGINT AS n_inserted
FROM runs
LEFT JOIN (SELECT request_id, count(*) AS n_added FROM added GROUP BY ALL) USING (request_id)
GROUP BY ALL
