SELECT location_id, slot + INTERVAL 10 MINUTE AS gap_start,
    lead(slot) OVER (PARTITION BY location_id ORDER BY slot) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 600000000 AS n_slots
FROM (
    SELECT DISTINCT location_id, time_bucket(INTERVAL 10 MINUTE, observed_at) AS slot FROM readings
)
QUALIFY n_slots > 0
