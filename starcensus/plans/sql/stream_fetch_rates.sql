SELECT source, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS period_start,
    count(*) AS attempts, count(*) FILTER (status = 200) AS responses_200,
    count(*) FILTER (status IN (403, 429)) AS rate_limited,
    count(*) FILTER (status >= 500) AS server_errors, count(*) - count(status) AS network_errors
FROM (SELECT DISTINCT seq, source, status, fetched_at, unnest([0, 15, 30, 45]) AS back FROM fetch_log)
GROUP BY ALL
