-- uses: bands
WITH counted AS (
    SELECT *, coalesce((SELECT max(lo) FROM bands WHERE lo <= stars), 0) AS band
    FROM (SELECT DISTINCT hit_id, id AS repo_id, stargazers_count AS stars, fetched_at FROM search_hits)
    WHERE stars IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY repo_id ORDER BY hit_id)
)
SELECT hit_id, repo_id, lag(band) OVER (PARTITION BY repo_id ORDER BY hit_id) AS from_band,
    band AS to_band, stars, fetched_at
FROM counted QUALIFY from_band != to_band
