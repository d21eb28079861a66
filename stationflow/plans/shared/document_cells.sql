-- uses: document_bodies
-- Every cell of the point axes and of each parameter, with its value if it reads as a number.
WITH arrays AS (
    SELECT response_id, false AS is_parameter, 'x' AS name,
        body -> '$.domain.axes.x.values' AS cells
    FROM document_bodies
    UNION ALL
    SELECT response_id, false, 'y', body -> '$.domain.axes.y.values'
    FROM document_bodies
    UNION ALL
    SELECT response_id, true, parameter.key, parameter.value -> '$.values'
    FROM (SELECT response_id, unnest(map_entries(parameters)) AS parameter FROM document_bodies)
),
cells AS (
    SELECT response_id, is_parameter, name,
        unnest(cells::JSON[]) AS cell,
        (generate_subscripts(cells::JSON[], 1) - 1)::INTEGER AS pos
    FROM arrays
    WHERE json_type(cells) = 'ARRAY'
)
SELECT response_id, is_parameter, name, pos,
    coalesce(json_type(cell), 'NULL') AS kind,
    CASE WHEN kind = 'VARCHAR' THEN cell ->> '$' END AS content,
    trim(content, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed,
    CASE
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (cell ->> '$')::DOUBLE
        WHEN kind = 'BOOLEAN' THEN ((cell ->> '$') = 'true')::DOUBLE
        WHEN regexp_full_match(
            trimmed, '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)', 'i'
        ) THEN trimmed::DOUBLE
    END AS number
FROM cells
