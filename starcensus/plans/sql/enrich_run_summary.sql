-- uses: attempts
SELECT run_id, count(*) AS attempts, count(*) FILTER (is_last AND answered) AS stamped,
    count(*) FILTER (is_last AND status = 404) AS not_found,
    count(*) FILTER (is_last AND NOT answered) AS failed
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY run_id, request_key) AS is_last
      FROM attempts WHERE source = 'enrich')
GROUP BY run_id
