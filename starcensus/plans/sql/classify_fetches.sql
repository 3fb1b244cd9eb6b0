-- uses: attempts
SELECT seq, run_id, source, status,
    CASE
        WHEN status IS NULL THEN 'network_error'
        WHEN status = 200 AND valid THEN 'ok'
        WHEN status = 404 AND source = 'enrich' THEN 'not_found'
        WHEN status IN (403, 429) THEN 'rate_limited'
        WHEN status >= 500 THEN 'server_error'
        ELSE 'fatal'
    END AS outcome,
    outcome IN ('network_error', 'rate_limited', 'server_error') AS retryable
FROM attempts
