-- uses: bands, leaves
SELECT star_min, star_max, date_min, date_max, repo_id,
    (row_number() OVER (leaf ORDER BY stars DESC, full_name, repo_id))::int AS position,
    ceil(position / 100)::int AS page, count(*) OVER leaf AS total_count,
    least(count(*) OVER leaf, 1000)::int AS fetched
FROM leaves JOIN placed ON stars BETWEEN star_min AND star_max AND day BETWEEN date_min AND date_max
WHERE is_fork IS NOT TRUE
WINDOW leaf AS (PARTITION BY star_min, star_max, date_min, date_max)
QUALIFY position <= 1000
