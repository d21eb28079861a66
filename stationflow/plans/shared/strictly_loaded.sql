-- uses: explode_observations, placed_readings
-- The readings after a strict load. Those that were stored before it have no response.
SELECT *
FROM (
    FROM placed_readings
    UNION ALL BY NAME
    FROM explode_observations
    WHERE response_id IN (SELECT response_id FROM judged_responses WHERE fault IS NULL)
)
QUALIFY row_number() OVER (
    PARTITION BY x_coordinate, y_coordinate, observed_at ORDER BY response_id NULLS FIRST, pos
) = 1
