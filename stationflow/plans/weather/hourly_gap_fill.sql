-- uses: reading_cells
WITH observed AS (
    SELECT location_id, measure_name, hour_bucket, hour_bucket AS seen_at, avg(value) AS mean
    FROM reading_cells
    WHERE is_plausible AND measure_name IN ('ff_10m_10', 'p_nap_msl_10', 't_dryb_10')
    GROUP BY ALL
),
hours AS (
    SELECT location_id, measure_name,
        unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR)) AS hour_bucket
    FROM observed
    GROUP BY location_id, measure_name
),
flanked AS (
    SELECT *,
        last_value(mean IGNORE NULLS) OVER forward AS mean_before,
        last_value(mean IGNORE NULLS) OVER backward AS mean_after,
        epoch(hour_bucket) - epoch(max(seen_at) OVER forward) AS since,
        epoch(min(seen_at) OVER backward) - epoch(max(seen_at) OVER forward) AS width
    FROM hours LEFT JOIN observed USING (location_id, measure_name, hour_bucket)
    WINDOW forward AS (PARTITION BY location_id, measure_name ORDER BY hour_bucket),
        backward AS (PARTITION BY location_id, measure_name ORDER BY hour_bucket DESC)
)
SELECT location_id, measure_name, hour_bucket,
    CASE
        WHEN width = 0 THEN mean
        WHEN width <= 6 * 3600 THEN mean_before + (mean_after - mean_before) * since / width
    END AS hourly_value,
    CASE
        WHEN width = 0 THEN 'observed'
        WHEN width <= 6 * 3600 THEN 'interpolated'
        ELSE 'missing'
    END AS origin
FROM flanked
