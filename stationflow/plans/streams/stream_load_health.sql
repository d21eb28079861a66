-- uses: judged_responses
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) - to_minutes(10 * back) AS window_start,
    count(*) AS n_responses,
    count(*) FILTER (fault = 'http_error') AS n_http_errors,
    count(*) FILTER (fault <> 'http_error') AS n_invalid,
    count(fault) / count(*) AS failure_share
FROM (SELECT *, unnest(range(6)) AS back FROM judged_responses)
GROUP BY ALL
