WITH ordered AS (
    SELECT coalesce(language, '') AS language, stars AS own,
        row_number() OVER richest AS place, sum(stars) OVER richest AS running,
        count(*) OVER whole AS n, sum(stars) OVER whole AS total
    FROM repos WHERE stars > 0
    WINDOW whole AS (PARTITION BY coalesce(language, '')),
        richest AS (PARTITION BY coalesce(language, '') ORDER BY stars DESC, repo_id)
)
SELECT language, n AS repos, total::bigint AS stars, sum(running - place * own) / (n * total) AS gini,
    sum(own) FILTER (place <= ceil(n / 100)) / total AS top_percent_share,
    min(place) FILTER (2 * running >= total) AS half_repos
FROM ordered GROUP BY language, n, total
