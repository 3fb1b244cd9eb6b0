WITH made AS (
    SELECT DISTINCT seq, run_id, source, fetched_at FROM fetch_log WHERE source IN ('search', 'enrich')
), loads AS (
    SELECT *, (
        SELECT count(*) FROM made other
        WHERE other.run_id = made.run_id AND other.source = made.source
            AND other.fetched_at <= made.fetched_at
            AND other.fetched_at > made.fetched_at - to_seconds(IF(made.source = 'search', 60, 3600))
    ) AS load
    FROM made
)
SELECT run_id, source, count(*) AS attempts, max(load) AS peak,
    first(fetched_at ORDER BY load DESC, fetched_at) AS peak_at,
    IF(source = 'search', 30, IF(polite, 15000, 5000)) AS quota, peak / quota AS usage
FROM loads LEFT JOIN crawl_runs USING (run_id)
GROUP BY run_id, source, polite
