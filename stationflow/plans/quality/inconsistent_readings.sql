SELECT location_id, observed_at, rule_name, low - high AS excess
FROM (
    SELECT location_id, observed_at,
        unnest(['wind_above_gust', 'minimum_above_air', 'air_above_maximum']) AS rule_name,
        unnest([ff_10m_10, tn_dryb_10, t_dryb_10]) AS low,
        unnest([fx_10m_10, t_dryb_10, tx_dryb_10]) AS high
    FROM readings
)
WHERE isfinite(low) AND isfinite(high) AND low > high
