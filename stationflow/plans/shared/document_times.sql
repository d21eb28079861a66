-- uses: document_bodies
-- Each position of each time axis, with its instant if it is valid.
SELECT response_id, pos,
    CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END AS raw_time,
    CASE WHEN regexp_full_match(
        raw_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
    ) THEN try_cast(
        raw_time || if(regexp_matches(raw_time, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ
    ) END AS observed_at
FROM (
    SELECT response_id, unnest(times) AS cell, (generate_subscripts(times, 1) - 1)::INTEGER AS pos
    FROM document_bodies
)
