SELECT response_id, station_code, received_at, http_status
FROM responses
WHERE http_status IS NULL OR http_status >= 300
