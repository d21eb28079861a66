-- uses: judged_responses
SELECT response_id, pos, name AS measure_name,
    if(kind = 'VARCHAR', 'string', lower(kind)) AS cell_kind, content AS raw_text
FROM document_cells
JOIN measure_order USING (name)
JOIN judged_responses USING (response_id)
WHERE is_sound AND number IS NULL
