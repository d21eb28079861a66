WITH dated AS (
    SELECT location_id, observed_at, (observed_at AT TIME ZONE 'UTC')::DATE AS obs_day,
        time_bucket(INTERVAL 10 MINUTE, observed_at) AS slot,
        len(list_filter([*COLUMNS('_10$')], lambda value: isfinite(value))) = 8 AS is_complete
    FROM readings
),
days AS (
    SELECT location_id,
        unnest(generate_series(min(obs_day), max(obs_day), INTERVAL 1 DAY))::DATE AS obs_day
    FROM dated
    GROUP BY location_id
)
SELECT location_id, obs_day, count(observed_at) AS n_readings,
    count(*) FILTER (observed_at <> slot) AS n_off_grid,
    144 - count(DISTINCT slot) AS missing_slots, count(*) FILTER (is_complete) AS n_complete
FROM days
LEFT JOIN dated USING (location_id, obs_day)
GROUP BY ALL
