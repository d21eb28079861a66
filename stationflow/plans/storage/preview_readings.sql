SELECT * FROM readings ORDER BY observed_at, location_id LIMIT 25
