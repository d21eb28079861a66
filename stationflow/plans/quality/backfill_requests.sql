WITH wanted AS (
    SELECT DISTINCT station_code, strftime(day, '%Y-%m-%dT00:00:00Z') AS start_datetime
    FROM locations, range(DATE '2025-01-10', DATE '2025-02-21', INTERVAL 1 DAY) AS days (day)
    WHERE station_code <> ''
),
covered AS (
    SELECT station_code,
        strftime(observed_at AT TIME ZONE 'UTC', '%Y-%m-%dT00:00:00Z') AS start_datetime,
        count(DISTINCT time_bucket(INTERVAL 10 MINUTE, observed_at)) AS n_slots
    FROM readings JOIN locations USING (location_id)
    GROUP BY ALL
)
SELECT station_code, start_datetime, 144 - coalesce(n_slots, 0) AS missing_slots,
    count(request_id) AS n_earlier_requests
FROM wanted
LEFT JOIN covered USING (station_code, start_datetime)
LEFT JOIN requests USING (station_code, start_datetime)
WHERE missing_slots > 0
GROUP BY ALL
