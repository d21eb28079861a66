-- The distance to every station on the map from every station and turbine on the map.
WITH points AS (
    SELECT kind, id, radians(x_coordinate) AS lon, radians(y_coordinate) AS lat
    FROM (
        SELECT 'station' AS kind, location_id AS id, x_coordinate, y_coordinate FROM locations
        UNION ALL
        SELECT 'turbine', turbine_id, x_coordinate, y_coordinate FROM turbines
    )
    WHERE isfinite(x_coordinate + y_coordinate)
        AND abs(x_coordinate) <= 180 AND abs(y_coordinate) <= 90
)
SELECT a.kind, a.id, b.id AS location_id,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin((b.lat - a.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)
    ))) AS distance_km
FROM points AS a
JOIN points AS b ON b.kind = 'station'
