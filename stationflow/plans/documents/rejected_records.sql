-- uses: judged_responses
WITH failures AS (
    SELECT response_id, pos, name, place
    FROM document_cells JOIN measure_order USING (name)
    WHERE number IS NULL
    UNION ALL
    SELECT response_id, pos, 'timestamp', 0 FROM document_times WHERE observed_at IS NULL
)
SELECT response_id, pos, raw_time,
    string_agg(name, ',' ORDER BY place) AS failed_fields, count(*)::INTEGER AS n_failed
FROM failures
JOIN document_times USING (response_id, pos)
JOIN judged_responses USING (response_id)
WHERE is_sound
GROUP BY ALL
