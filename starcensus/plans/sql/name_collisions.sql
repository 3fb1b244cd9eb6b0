SELECT full_name, count(*) AS repos, count(*) - count(eco_synced_at) AS pending,
    max(repo_id) FILTER (place = 1) AS current_id,
    list(repo_id ORDER BY repo_id) FILTER (place > 1) AS stale_ids,
    coalesce(sum(stars) FILTER (place > 1), 0)::bigint AS stale_stars
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY full_name ORDER BY source_synced_at DESC NULLS LAST, repo_id DESC
    ) AS place
    FROM repos
)
GROUP BY full_name HAVING count(*) > 1
