-- uses: judged_responses
SELECT response_id, pos, x_coordinate, y_coordinate, observed_at,
    max(number) FILTER (name = 'dd_10') AS dd_10,
    max(number) FILTER (name = 'ff_10m_10') AS ff_10m_10,
    max(number) FILTER (name = 'fx_10m_10') AS fx_10m_10,
    max(number) FILTER (name = 'p_nap_msl_10') AS p_nap_msl_10,
    max(number) FILTER (name = 'tn_10cm_past_6h_10') AS tn_10cm_past_6h_10,
    max(number) FILTER (name = 't_dryb_10') AS t_dryb_10,
    max(number) FILTER (name = 'tn_dryb_10') AS tn_dryb_10,
    max(number) FILTER (name = 'tx_dryb_10') AS tx_dryb_10
FROM judged_responses
JOIN document_times USING (response_id)
JOIN document_cells USING (response_id, pos)
WHERE is_sound
GROUP BY ALL
