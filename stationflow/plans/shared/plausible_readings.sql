-- uses: reading_cells
-- The readings with their implausible values made null.
SELECT location_id, observed_at, hour_bucket,
    max(value) FILTER (is_plausible AND measure_name = 'dd_10') AS direction,
    max(value) FILTER (is_plausible AND measure_name = 'ff_10m_10') AS wind,
    max(value) FILTER (is_plausible AND measure_name = 'fx_10m_10') AS gust,
    max(value) FILTER (is_plausible AND measure_name = 'p_nap_msl_10') AS pressure,
    max(value) FILTER (is_plausible AND measure_name = 't_dryb_10') AS temperature,
    max(value) FILTER (is_plausible AND measure_name = 'tn_dryb_10') AS lowest,
    max(value) FILTER (is_plausible AND measure_name = 'tx_dryb_10') AS highest
FROM reading_cells
GROUP BY ALL
