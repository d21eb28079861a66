-- uses: judged_responses
SELECT x_coordinate, y_coordinate, location_id, station_code, station_name,
    NULL::BIGINT AS first_response_id
FROM locations
UNION ALL
SELECT x_coordinate, y_coordinate,
    (SELECT coalesce(max(location_id), 0) FROM locations)
        + row_number() OVER (ORDER BY min(response_id)),
    first(identifier ORDER BY response_id), NULL, min(response_id)
FROM judged_responses ANTI JOIN locations USING (x_coordinate, y_coordinate)
WHERE is_sound
GROUP BY x_coordinate, y_coordinate
