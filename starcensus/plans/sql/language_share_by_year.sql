WITH counted AS (
    SELECT language, year(created_at) AS year, count(*) AS n FROM repos
    WHERE language != '' AND year(created_at) BETWEEN 2007 AND 2026 GROUP BY ALL
), filled AS (
    SELECT language, year, coalesce(n, 0) AS repos,
        coalesce(n / sum(n) OVER (PARTITION BY year), 0) AS share
    FROM (SELECT language, unnest(range(min(year), 2027)) AS year FROM counted GROUP BY language)
    LEFT JOIN counted USING (language, year)
)
SELECT language, year::int AS year, repos, (sum(repos) OVER series)::bigint AS running_repos,
    share, share - lag(share) OVER series AS share_change
FROM filled WINDOW series AS (PARTITION BY language ORDER BY year)
