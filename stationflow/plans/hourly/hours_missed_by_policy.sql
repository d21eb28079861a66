SELECT location_id, hour_bucket,
    count(*) FILTER (
        hour_bucket AT TIME ZONE 'UTC' < (inserted_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH
    ) AS n_missed,
    count(*) AS n_readings, max(inserted_at) AS last_inserted_at
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, observed_at) AS hour_bucket FROM readings)
GROUP BY location_id, hour_bucket
HAVING n_missed > 0
