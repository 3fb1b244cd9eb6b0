-- uses: crawled
WITH effects AS (
    SELECT since AS seq, lead(since) OVER history IS NULL AS is_current,
        full_name IS DISTINCT FROM lag(full_name) OVER history AS is_named
    FROM namings WINDOW history AS (PARTITION BY repo_id ORDER BY since)
    UNION ALL SELECT seq, true, false FROM received
), counted AS (
    SELECT seq, count(*) FILTER (is_current) AS current_rows, count(*) FILTER (is_named) AS named_rows
    FROM effects GROUP BY seq
)
SELECT DISTINCT fetch_log.*, current_rows, named_rows
FROM fetch_log JOIN counted ON fetch_log.seq = counted.seq
WHERE current_rows + named_rows > 0
