-- uses: judged_responses
SELECT x_coordinate, y_coordinate,
    first(identifier ORDER BY response_id) AS station_code, min(response_id) AS first_response_id
FROM judged_responses
WHERE is_sound
GROUP BY ALL
