-- uses: keyed_rows
WITH arrived AS (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS day FROM keyed_rows)
SELECT received_day, count(*) FILTER (day = received_day) AS n_rows,
    count(DISTINCT (location_id, observed_at)) FILTER (day = received_day) AS keys_on_day,
    count(DISTINCT (location_id, observed_at)) AS keys_so_far,
    count(DISTINCT location_id) AS stations_so_far
FROM (SELECT DISTINCT day AS received_day FROM arrived)
JOIN arrived ON day <= received_day
GROUP BY received_day
