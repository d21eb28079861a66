-- uses: explode_observations
WITH flawless AS (
    SELECT response_id,
        first(identifier) OVER (
            PARTITION BY x_coordinate, y_coordinate ORDER BY response_id
        ) AS station_code
    FROM judged_responses
    WHERE fault IS NULL
),
loaded AS (
    SELECT *
    FROM explode_observations JOIN flawless USING (response_id)
    QUALIFY row_number() OVER (
        PARTITION BY x_coordinate, y_coordinate, observed_at ORDER BY response_id, pos
    ) = 1
)
SELECT x_coordinate, y_coordinate, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket,
    station_code, avg(COLUMNS('_10$'))
FROM loaded
WHERE observed_at >= '2025-02-01 00:00:00Z' AND observed_at < '2025-02-19 00:00:00Z'
GROUP BY ALL
