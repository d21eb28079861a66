-- uses: strictly_loaded
-- The readings after a strict load. The id and load time of an added row are left null.
SELECT x_coordinate, y_coordinate, observed_at, COLUMNS('_10$'), location_id, inserted_at,
    response_id IS NOT NULL AS is_new
FROM strictly_loaded
