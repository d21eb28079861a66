-- The staged rows that have a station and a time.
SELECT * FROM staged_readings WHERE observed_at IS NOT NULL AND location_id IS NOT NULL
