-- uses: catalog, items, answers
-- For each answer, the name that each repository which ever bore that name had at that moment.
namings AS (
    SELECT repo_id, seq::hugeint AS since, arg_max(full_name, position) AS full_name
    FROM items WHERE NOT probe GROUP BY ALL
    UNION ALL SELECT repo_id, -(2 ** 70)::hugeint, full_name FROM catalog
),
reached AS (
    SELECT offered.repo_id, seq
    FROM (SELECT DISTINCT repo_id, seq, full_name FROM namings JOIN answers USING (full_name)) offered
    ASOF JOIN namings ON offered.repo_id = namings.repo_id AND offered.seq > namings.since
    WHERE offered.full_name = namings.full_name
),
received AS (SELECT repo_id, max(seq) AS seq FROM reached GROUP BY ALL),
listed_catalog AS (
    SELECT * FROM catalog ANTI JOIN last_items USING (repo_id)
    UNION ALL BY NAME
    SELECT * FROM last_items LEFT JOIN (SELECT repo_id, COLUMNS('^eco_') FROM catalog) USING (repo_id)
),
crawled AS (
    SELECT * FROM listed_catalog ANTI JOIN received USING (repo_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (seq)
    FROM (SELECT COLUMNS(lambda c: c NOT LIKE 'eco%'), eco_dependencies FROM listed_catalog)
    JOIN received USING (repo_id)
    JOIN (SELECT seq, COLUMNS('^eco_') FROM answers) USING (seq)
)
