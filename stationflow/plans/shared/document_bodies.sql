-- The bodies that are JSON objects under a status below 300.
SELECT response_id, received_at, body,
    CASE WHEN json_type(body, '$."inspiregloss:Identifier"') = 'VARCHAR'
        THEN body ->> '$."inspiregloss:Identifier"' END AS identifier,
    CASE WHEN json_type(body, '$.domain.axes.t.values') = 'ARRAY'
        THEN (body -> '$.domain.axes.t.values')::JSON[] END AS times,
    CASE WHEN json_type(body, '$.ranges') = 'OBJECT'
        THEN (body -> '$.ranges')::MAP(VARCHAR, JSON) END AS parameters
FROM (
    SELECT response_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS body
    FROM responses
    WHERE http_status < 300
)
WHERE json_type(body) = 'OBJECT'
