-- uses: judged_responses
SELECT response_id, is_document, identifier, x_coordinate, y_coordinate, n_times
FROM judged_responses
JOIN responses USING (response_id)
WHERE http_status < 300 AND body IS NOT NULL
