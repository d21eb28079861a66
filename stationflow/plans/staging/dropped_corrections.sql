-- uses: keyed_rows
SELECT batch_id, pos, measure_name, location_id, observed_at,
    first_value(value) OVER (
        PARTITION BY observed_at, location_id, measure_name ORDER BY batch_id NULLS FIRST, pos
    ) AS kept_value,
    value AS offered_value
FROM (SELECT DISTINCT * FROM keyed_rows UNION ALL BY NAME FROM readings)
UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS('_10$')))
QUALIFY isfinite(value) AND value IS DISTINCT FROM kept_value
