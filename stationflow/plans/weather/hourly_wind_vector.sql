-- uses: plausible_readings
SELECT *, sqrt(east_ms * east_ms + north_ms * north_ms) AS vector_speed,
    CASE WHEN vector_speed >= 0.000001
        THEN round(degrees(atan2(east_ms, north_ms)) + 180, 3) % 360 END AS from_degrees
FROM (
    SELECT location_id, hour_bucket, count(*) AS n_readings,
        avg(-wind * sin(radians(direction))) AS east_ms,
        avg(-wind * cos(radians(direction))) AS north_ms
    FROM plausible_readings
    WHERE wind IS NOT NULL AND direction IS NOT NULL
    GROUP BY ALL
)
