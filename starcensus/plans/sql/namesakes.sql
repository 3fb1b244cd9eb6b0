SELECT full_name, repo_id, stars, eco_synced_at IS NULL AS pending,
    count(*) OVER (PARTITION BY full_name) AS bearers,
    first(repo_id) OVER (
        PARTITION BY full_name ORDER BY source_synced_at DESC NULLS LAST, repo_id DESC
    ) AS current_id,
    repo_id != current_id AS stale
FROM repos QUALIFY bearers > 1
