-- uses: attempts
SELECT source, CASE
        WHEN opening = '' THEN 'empty'
        WHEN opening = '<' THEN 'markup'
        WHEN opening != '{' THEN 'not_an_object'
        WHEN len(string_split(structure, '{')) > len(string_split(structure, '}')) THEN 'cut_off'
        ELSE 'wrong_shape'
    END AS reason,
    count(*) AS responses, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
    max(seq) AS last_seq
FROM (
    SELECT *, regexp_extract(coalesce(body, ''), '\S') AS opening,
        regexp_replace(body, '"([^"\\]|\\.)*"?', '', 'gs') AS structure
    FROM attempts WHERE status = 200 AND NOT valid
)
GROUP BY ALL
