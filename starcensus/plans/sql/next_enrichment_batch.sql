-- uses: attempts
WITH failed AS (
    SELECT request_key FROM attempts
    WHERE source = 'enrich' AND run_id = (
        SELECT run_id FROM attempts WHERE source = 'enrich' ORDER BY fetched_at DESC, seq DESC LIMIT 1
    )
    GROUP BY request_key HAVING NOT arg_max(answered, seq)
)
SELECT (row_number() OVER (ORDER BY stars DESC NULLS LAST, full_name, repo_id))::int AS position,
    repo_id, full_name, stars
FROM repos WHERE eco_synced_at IS NULL AND full_name NOT IN (SELECT * FROM failed)
QUALIFY position <= 500
