-- uses: judged_responses
WITH flagged AS (
    SELECT *,
        lag([x_coordinate, y_coordinate]) OVER (PARTITION BY identifier ORDER BY response_id)
            IS DISTINCT FROM [x_coordinate, y_coordinate] AS moved
    FROM judged_responses
    WHERE is_sound AND identifier IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (moved) OVER (PARTITION BY identifier ORDER BY response_id) AS version_no
    FROM flagged
),
versions AS (
    SELECT identifier, version_no, x_coordinate, y_coordinate,
        count(*) AS n_responses, arg_min(received_at, response_id) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY identifier ORDER BY version_no) AS valid_to
FROM versions
