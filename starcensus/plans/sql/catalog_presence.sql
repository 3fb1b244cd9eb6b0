-- uses: visits
WITH stored AS (
    SELECT * FROM (SELECT *, 1 AS side FROM repos UNION ALL BY NAME SELECT *, 2 AS side FROM repos_legacy)
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY source_synced_at DESC NULLS LAST, side) = 1
), seen AS (
    SELECT repo_id, max(source_synced_at) AS last_seen_at
    FROM (SELECT repo_id, source_synced_at FROM items UNION ALL SELECT id, fetched_at FROM search_hits)
    GROUP BY ALL
), relisted AS (
    SELECT repo_id, count(*) AS times
    FROM stored JOIN visits
        ON stars BETWEEN star_min AND star_max AND created_at::date BETWEEN date_min AND date_max
    WHERE state = 'done' AND distinct_ids >= total_count AND NOT incomplete AND is_fork IS NOT TRUE
        AND (first_fetched_at > source_synced_at) IS NOT FALSE
    GROUP BY ALL
)
SELECT repo_id, full_name,
    CASE WHEN last_seen_at IS NOT NULL THEN 'seen' WHEN times > 0 THEN 'missing' ELSE 'unchecked' END
        AS status,
    last_seen_at, coalesce(times, 0) AS relistings
FROM stored LEFT JOIN seen USING (repo_id) LEFT JOIN relisted USING (repo_id)
