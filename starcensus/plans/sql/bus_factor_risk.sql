-- uses: catalog
SELECT (row_number() OVER (ORDER BY coalesce(stars, 0) DESC, full_name, repo_id))::int AS rank,
    repo_id, full_name, coalesce(stars, 0) AS stars, eco_dds, eco_total_committers,
    (date '2026-08-01' - pushed_at::date)::int AS idle_days,
    [kind FOR kind IN ['contributing', 'license', 'readme', 'security']
     IF NOT list_contains(coalesce(eco_files, []), kind)] AS missing_files,
    IF(owner != '', count(*) OVER (PARTITION BY owner), NULL) AS owner_at_risk
FROM catalog
WHERE archived IS NOT TRUE AND eco_subscribers IS NOT NULL AND isfinite(eco_dds) AND eco_dds < 0.2
QUALIFY rank <= 1000
