-- The eight measures and their column order.
SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
FROM (
    SELECT [
        'dd_10', 'ff_10m_10', 'fx_10m_10', 'p_nap_msl_10',
        'tn_10cm_past_6h_10', 't_dryb_10', 'tn_dryb_10', 'tx_dryb_10'
    ] AS names
)
