-- uses: judged_responses
-- The stations after a strict load.
SELECT x_coordinate, y_coordinate, station_code, location_id, NULL::BIGINT AS first_response_id
FROM locations
UNION ALL
SELECT x_coordinate, y_coordinate, arg_min(identifier, response_id),
    (SELECT coalesce(max(location_id), 0) FROM locations)
        + row_number() OVER (ORDER BY min(response_id)),
    min(response_id)
FROM judged_responses ANTI JOIN locations USING (x_coordinate, y_coordinate)
WHERE fault IS NULL
GROUP BY x_coordinate, y_coordinate
