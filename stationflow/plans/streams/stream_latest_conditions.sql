-- uses: keyed_rows
SELECT location_id, measure_name, observed_at, value AS latest_value
FROM keyed_rows UNPIVOT (value FOR measure_name IN (COLUMNS('_10$')))
WHERE isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY location_id, measure_name ORDER BY observed_at DESC, batch_id, pos
) = 1
