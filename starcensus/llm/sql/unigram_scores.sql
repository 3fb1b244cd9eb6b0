-- Each document's log probability under add-a-half token counts. The empty string ends a text.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        -- CRC-32 of the id's digits, one bit at a time.
        SELECT *, xor(4294967295, list_reduce(
            flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)]
                FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
            4294967295)) % 5 = 1 AS held_out
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5)::DOUBLE / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
