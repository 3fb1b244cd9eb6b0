WITH years AS (
    SELECT year(created_at)::int AS year, count(*) AS repos, coalesce(sum(stars), 0)::bigint AS stars
    FROM repos WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT * FROM years LEFT JOIN (
    SELECT year, repos / max(repos) OVER () AS repos_share,
        stars / greatest(max(stars) OVER (), 1) AS stars_share
    FROM years WHERE year BETWEEN 2007 AND 2100
) USING (year)
