-- uses: build_requests
WITH RECURSIVE walk AS (
    SELECT request_id, min(response_id) AS response_id, 0 AS moves
    FROM responses
    WHERE request_id IN (SELECT request_id FROM build_requests WHERE problem IS NULL)
    GROUP BY request_id
    UNION ALL
    SELECT walk.request_id, target.response_id, moves + 1
    FROM walk
    JOIN responses AS here USING (response_id)
    JOIN responses AS target ON target.response_id = here.redirect_id
    WHERE here.http_status IN (301, 302, 303, 307, 308) AND moves <= 20
),
ends AS (
    SELECT request_id, max(moves) AS moves, arg_max(response_id, walk.moves) AS reached
    FROM walk
    GROUP BY request_id
)
SELECT build_requests.request_id,
    CASE
        WHEN problem IS NOT NULL THEN 'invalid'
        WHEN moves IS NULL THEN 'no_answer'
        WHEN moves > 20 THEN 'too_many_redirects'
        WHEN http_status < 300 THEN 'ok'
        ELSE 'http_error'
    END AS outcome,
    response_id, http_status,
    if(moves <= 20, moves, NULL) AS n_redirects,
    if(outcome = 'ok', strlen(body), NULL) AS body_bytes
FROM build_requests
LEFT JOIN ends USING (request_id)
LEFT JOIN responses ON response_id = reached AND moves <= 20
