-- uses: bands
WITH clipped AS (
    SELECT run_id, greatest(lo, coalesce(min_stars, 10)) AS star_min,
        least(IF(priority = 1, NULL, hi), coalesce(nullif(max_stars, 0), 10000000)) AS star_max,
        coalesce(date_from, date '2007-01-01') AS date_min,
        coalesce(date_to, started_at::date) AS date_max
    FROM crawl_runs, bands WHERE command IN ('enumerate', 'crawl')
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY star_min DESC))::int AS priority,
    star_min, star_max, date_min, date_max, (
        SELECT count(*) FROM placed
        WHERE is_fork IS NOT TRUE AND stars BETWEEN star_min AND star_max
            AND day BETWEEN date_min AND date_max
    ) AS repos
FROM clipped WHERE star_min <= star_max
