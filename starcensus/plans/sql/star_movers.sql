WITH closings AS (
    SELECT id AS repo_id, date_trunc('week', fetched_at)::date AS week, full_name,
        stargazers_count AS stars
    FROM search_hits WHERE stargazers_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, week ORDER BY fetched_at DESC, hit_id DESC) = 1
), gains AS (
    SELECT now.*, coalesce(before.stars, repos.stars) AS previous_stars,
        now.stars::bigint - previous_stars AS gain
    FROM closings now
    ASOF LEFT JOIN closings before ON now.repo_id = before.repo_id AND now.week > before.week
    LEFT JOIN repos ON repos.repo_id = now.repo_id
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY gain DESC, repo_id))::int AS rank,
    repo_id, full_name, previous_stars, stars, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 100
