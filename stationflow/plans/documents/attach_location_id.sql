-- uses: explode_observations
SELECT location_id, response_id, pos, observed_at, COLUMNS('_10$')
FROM explode_observations
LEFT JOIN locations USING (x_coordinate, y_coordinate)
WHERE response_id IN (SELECT response_id FROM judged_responses WHERE fault IS NULL)
