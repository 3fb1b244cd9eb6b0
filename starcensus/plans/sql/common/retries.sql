numbered AS (
    SELECT *, count(*) FILTER (attempt = 1) OVER (PARTITION BY run_id, request_key ORDER BY seq)
            AS request,
        attempt < 4 AND (status IS NULL OR status >= 500) AS backs_off
    FROM (SELECT DISTINCT * FROM fetch_log WHERE source = 'enrich')
), waits AS (
    SELECT *, CASE
        WHEN backs_off THEN [1, 2, 4][least(3, count(*) FILTER (backs_off) OVER (
            PARTITION BY run_id, request_key, request ORDER BY seq
        ))]
        WHEN attempt >= 4 OR status NOT IN (403, 429) THEN NULL
        WHEN retry_after_s > 0 THEN retry_after_s + 1::double
        WHEN reset_epoch > epoch(fetched_at) THEN reset_epoch - epoch(fetched_at) + 1
        ELSE 30
    END AS wait_s
    FROM numbered
), run_retries AS (
    SELECT run_id, count(*) FILTER (status >= 500) AS server_errors,
        count(*) FILTER (status IN (403, 429)) AS rate_limit_hits, count(wait_s) AS retries,
        coalesce(sum(wait_s), 0) AS retry_wait_s
    FROM waits GROUP BY run_id
)
