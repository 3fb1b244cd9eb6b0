WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM benchmark
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM document_terms
), norms AS (
    SELECT doc_id, 75 + 25 * count(*) * n_docs // n_terms AS m
    FROM document_terms, totals GROUP BY doc_id, n_docs, n_terms
), postings AS (
    SELECT term, doc_id, count(*) AS tf FROM document_terms GROUP BY term, doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::int AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
