-- uses: tree
WITH visited AS (SELECT * FROM tree WHERE purpose = 'search' AND NOT finished)
SELECT * FROM crawl_windows ANTI JOIN visited USING (star_min, star_max, date_min, date_max)
UNION ALL
SELECT star_min, star_max, date_min, date_max, visited.total_count::int,
    IF(visited.interior, fetched, least(visited.total_count, 1000))::int,
    timestamp '2026-08-01', visited.interior
FROM visited LEFT JOIN crawl_windows USING (star_min, star_max, date_min, date_max)
