WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        nullif(regexp_replace(lower(coalesce(
            nullif(regexp_extract(trim(source), '^\w+://([^/:?#]+)', 1), ''), trim(source)
        )), '^www\.', ''), '') AS host
    FROM documents
),
windows AS (
    SELECT doc_id, pos, word, lead(word) OVER in_text AS second, lead(word, 2) OVER in_text AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY pos)
),
repeated_windows AS (
    SELECT doc_id, pos
    FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
),
repeated_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([pos, pos + 1, pos + 2]) AS covered FROM repeated_windows)
    GROUP BY doc_id
),
repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
counted AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated_lines USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
),
judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counted
),
hosts AS (
    SELECT
        host,
        count(*)::DOUBLE AS n,
        count_if(base_failed OR 100 * n_symbols > 10 * word_chars)::DOUBLE AS failed,
        sum(failed) OVER () / sum(n) OVER () AS mean
    FROM judged
    WHERE host IS NOT NULL
    GROUP BY host
),
spread AS (
    SELECT
        sum(n * (failed / n - mean) ** 2 / nullif(mean * (1 - mean), 0)) - (count(*) - 1) AS excess,
        sum(n) - sum(n * n) / sum(n) - (count(*) - 1) AS leverage,
        CASE
            WHEN excess > 0 AND leverage > 0 THEN least(greatest(leverage / excess - 1, 2), 1000)
            ELSE 1000
        END AS strength
    FROM hosts
),
rates AS (
    SELECT host, (failed + mean * strength) / (n + strength) AS host_rate
    FROM (SELECT *, (SELECT strength FROM spread) AS strength FROM hosts)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(host_rate <= 0.5, true) AS kept,
    host,
    host_rate,
    coalesce(host_rate > 0.5, false) AS host_rejected
FROM judged LEFT JOIN rates USING (host)
