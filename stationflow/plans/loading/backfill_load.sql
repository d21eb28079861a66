-- uses: explode_observations, fetch_coverages, placed_readings
WITH ordered AS (
    SELECT request_id, station_code,
        time_bucket(INTERVAL 10 MINUTE, TRY_CAST(start_datetime AS TIMESTAMPTZ)) AS first_slot
    FROM requests
    JOIN fetch_coverages USING (request_id)
    WHERE outcome <> 'invalid'
),
complete AS (
    SELECT request_id
    FROM ordered
    JOIN locations USING (station_code)
    JOIN readings USING (location_id)
    WHERE observed_at >= first_slot AND observed_at < first_slot + INTERVAL 24 HOUR
    GROUP BY request_id
    HAVING count(DISTINCT time_bucket(INTERVAL 10 MINUTE, observed_at)) = 144
),
runs AS (
    SELECT request_id, response_id,
        CASE
            WHEN request_id IN (FROM complete) THEN 'complete'
            WHEN outcome <> 'ok' THEN outcome
            ELSE coalesce(fault, 'loaded')
        END AS outcome
    FROM fetch_coverages
    LEFT JOIN (SELECT response_id, fault FROM judged_responses) USING (response_id)
),
added AS (
    SELECT min(request_id) AS request_id, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket
    FROM runs
    JOIN explode_observations USING (response_id)
    ANTI JOIN placed_readings USING (x_coordinate, y_coordinate, observed_at)
    WHERE outcome = 'loaded'
    GROUP BY x_coordinate, y_coordinate, observed_at
)
SELECT request_id, outcome, count(hour_bucket) AS n_inserted, count(DISTINCT hour_bucket) AS n_hours
FROM runs
LEFT JOIN added USING (request_id)
GROUP BY ALL
