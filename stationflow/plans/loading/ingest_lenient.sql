-- uses: explode_observations, placed_readings, upsert_locations
SELECT x_coordinate, y_coordinate, observed_at, station_code, COLUMNS('_10$'),
    response_id IS NOT NULL AS is_new
FROM (FROM placed_readings UNION ALL BY NAME FROM explode_observations)
JOIN upsert_locations USING (x_coordinate, y_coordinate)
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY x_coordinate, y_coordinate, observed_at ORDER BY response_id NULLS FIRST, pos
) = 1
