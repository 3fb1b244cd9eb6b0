-- uses: answers
WITH queue_1 AS (
    SELECT repo_id, full_name, stars,
        CASE status WHEN 200 THEN 'enriched' WHEN 404 THEN 'not_found' ELSE 'failed' END AS outcome,
        row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, repo_id) AS position
    FROM repos LEFT JOIN last_answers USING (full_name)
    WHERE repos.eco_synced_at IS NULL
), queue_2 AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY position) AS position) FROM queue_1
    WHERE outcome = 'failed' OR full_name NOT IN (SELECT full_name FROM queue_1 WHERE position <= 500)
), queue_3 AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY position) AS position) FROM queue_2
    WHERE outcome = 'failed' OR full_name NOT IN (SELECT full_name FROM queue_2 WHERE position <= 500)
)
SELECT run, position::int AS position, repo_id, full_name, outcome
FROM (SELECT 1 AS run, * FROM queue_1 UNION ALL SELECT 2, * FROM queue_2
      UNION ALL SELECT 3, * FROM queue_3)
WHERE position <= 500
