-- uses: strictly_loaded, strict_stations
SELECT x_coordinate, y_coordinate, station_code, strict_stations.location_id,
    count(observed_at) AS n_readings, min(observed_at) AS first_at, max(observed_at) AS last_at
FROM strict_stations
LEFT JOIN strictly_loaded USING (x_coordinate, y_coordinate)
GROUP BY ALL
