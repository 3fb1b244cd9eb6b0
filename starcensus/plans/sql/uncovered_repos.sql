-- uses: bands, leaves
SELECT repo_id, full_name, stars, day AS created_on, CASE
        WHEN stars IS NULL OR day IS NULL THEN 'no_position'
        WHEN stars < 10 OR stars > 10000000 OR day < '2007-01-01' OR day > '2026-06-30'
        THEN 'out_of_scope'
        ELSE 'not_crawled'
    END AS reason
FROM placed
ANTI JOIN leaves ON stars BETWEEN star_min AND star_max AND day BETWEEN date_min AND date_max
