-- uses: plausible_readings
WITH strong AS (
    SELECT *,
        observed_at >= lag(observed_at) OVER (PARTITION BY location_id ORDER BY observed_at)
            + INTERVAL 60 MINUTE AS follows_lull
    FROM plausible_readings
    WHERE gust >= 20
),
numbered AS (
    SELECT *,
        count(*) FILTER (follows_lull)
            OVER (PARTITION BY location_id ORDER BY observed_at) AS episode
    FROM strong
)
SELECT location_id, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS n_readings, max(gust) AS max_gust
FROM numbered
GROUP BY location_id, episode
