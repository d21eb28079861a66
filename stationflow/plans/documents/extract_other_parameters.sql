-- uses: judged_responses
SELECT response_id, name AS parameter_name, pos, observed_at, number AS number_value,
    if(number IS NULL, content, NULL) AS text_value
FROM document_cells
JOIN document_parameters USING (response_id, name)
JOIN document_times USING (response_id, pos)
WHERE is_parameter AND NOT is_measure AND n_cells = n_times AND observed_at IS NOT NULL
    AND response_id IN (SELECT response_id FROM judged_responses WHERE is_sound)
