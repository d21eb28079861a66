-- The stored readings with the point of their station.
SELECT x_coordinate, y_coordinate, readings.* FROM readings JOIN locations USING (location_id)
