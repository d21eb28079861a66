-- uses: reading_cells
WITH flagged AS (
    SELECT *,
        isfinite(value) AND value = lag(value) OVER series
            AND lag(observed_at) OVER series >= observed_at - INTERVAL 10 MINUTE AS repeats
    FROM reading_cells
    WHERE measure_name IN ('dd_10', 'ff_10m_10', 't_dryb_10')
    WINDOW series AS (PARTITION BY location_id, measure_name ORDER BY observed_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (repeats IS NOT TRUE)
            OVER (PARTITION BY location_id, measure_name ORDER BY observed_at) AS run
    FROM flagged
)
SELECT location_id, measure_name, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS n_readings, max(value) AS stuck_value
FROM numbered
GROUP BY location_id, measure_name, run
HAVING n_readings >= 12
