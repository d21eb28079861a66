WITH checked AS (
    SELECT *,
        try_strptime(start_datetime, '%Y-%m-%dT%H:%M:%SZ') AS start,
        CASE
            WHEN coalesce(station_code, '') = '' THEN 'no_station'
            WHEN start IS NULL OR strftime(start, '%Y-%m-%dT%H:%M:%SZ') <> start_datetime
                THEN 'bad_start'
        END AS problem
    FROM requests
)
SELECT request_id,
    if(problem IS NULL, 'https://weather.example/locations/' || station_code, NULL) AS url,
    if(
        problem IS NULL,
        start_datetime || strftime(start + INTERVAL 24 HOUR, '/%Y-%m-%dT%H:%M:%SZ'),
        NULL
    ) AS datetime_range,
    problem
FROM checked
