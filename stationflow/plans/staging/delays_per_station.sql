-- uses: keyed_rows
SELECT location_id, list((epoch_us(received_at) - epoch_us(observed_at)) / 3600e6) AS hours
FROM keyed_rows
GROUP BY ALL
