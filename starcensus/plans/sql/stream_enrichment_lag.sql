SELECT hit_id, id AS repo_id, seq, status,
    (epoch_us(response.fetched_at) - epoch_us(hit.fetched_at)) // 1000000 AS lag_s
FROM search_hits hit
LEFT JOIN (SELECT * FROM fetch_log WHERE source = 'enrich' AND status IN (200, 404)) response
    ON request_key = full_name
    AND response.fetched_at BETWEEN hit.fetched_at AND hit.fetched_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY response.fetched_at, seq) = 1
