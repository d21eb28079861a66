-- uses: judged_responses
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day,
    count(*) AS n_documents, coalesce(sum(n_times), 0)::BIGINT AS n_collected,
    count(*) FILTER (fault IS NULL) AS n_flawless,
    coalesce(sum(n_times) FILTER (fault IS NULL), 0)::BIGINT AS n_loadable
FROM judged_responses
WHERE is_document
GROUP BY ALL
