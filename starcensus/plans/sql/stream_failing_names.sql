-- uses: attempts
SELECT request_key AS full_name, count(*) AS attempts, count(DISTINCT run_id) AS runs,
    min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
    first(status ORDER BY seq DESC) AS last_status
FROM (SELECT * FROM attempts WHERE source = 'enrich'
      QUALIFY NOT bool_or(answered) OVER (PARTITION BY request_key ORDER BY seq DESC))
GROUP BY request_key HAVING count(*) >= 4
