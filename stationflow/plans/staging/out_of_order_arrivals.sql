-- uses: keyed_rows
WITH lags AS (
    SELECT location_id,
        epoch_us(max(observed_at) OVER (PARTITION BY location_id ORDER BY batch_id, pos))
            - epoch_us(observed_at) AS micros
    FROM (SELECT DISTINCT * FROM keyed_rows)
)
SELECT location_id, count(*) AS n_rows, count(*) FILTER (micros > 0) AS n_behind,
    count(*) FILTER (micros > 12 * 3600e6) AS n_over_12h, max(micros) // 1000000 AS max_lag_seconds
FROM lags
GROUP BY ALL
