-- uses: crawled
WITH listings AS (
    SELECT * EXCLUDE (seq, position, total_count, incomplete_results, probe), seq::hugeint AS since
    FROM items WHERE NOT probe QUALIFY position = max(position) OVER (PARTITION BY repo_id, seq)
    UNION ALL BY NAME
    SELECT COLUMNS(lambda c: c NOT LIKE 'eco%'), -(2 ** 70)::hugeint AS since FROM catalog
), enrichments AS (
    SELECT repo_id, seq::hugeint AS since, COLUMNS('^eco_') FROM reached JOIN answers USING (seq)
    UNION ALL BY NAME
    SELECT repo_id, -(2 ** 70)::hugeint AS since,
        COLUMNS(lambda c: c LIKE 'eco%' AND c != 'eco_dependencies')
    FROM catalog
), moments AS (
    SELECT repo_id, since, NULL AS status FROM listings
    UNION ALL SELECT repo_id, seq, status FROM reached JOIN answers USING (seq)
), states AS (
    (SELECT * FROM catalog LIMIT 0)
    UNION ALL BY NAME
    SELECT * FROM moments
    ASOF JOIN listings USING (repo_id, since)
    ASOF LEFT JOIN enrichments USING (repo_id, since)
    LEFT JOIN (SELECT repo_id, eco_dependencies FROM catalog) USING (repo_id)
), writes AS (
    SELECT *, states AS now, lag(states) OVER (PARTITION BY repo_id ORDER BY since) AS was FROM states
)
SELECT since::bigint AS seq,
    CASE status WHEN 200 THEN 'enriched' WHEN 404 THEN 'not_found'
        ELSE IF(was.repo_id IS NULL, 'inserted', 'updated') END AS change,
    list_filter([
        IF(now.repo_id IS DISTINCT FROM was.repo_id, 'repo_id', NULL),
        IF(now.full_name IS DISTINCT FROM was.full_name, 'full_name', NULL),
        IF(now.owner IS DISTINCT FROM was.owner, 'owner', NULL),
        IF(now.name IS DISTINCT FROM was.name, 'name', NULL),
        IF(now.description IS DISTINCT FROM was.description, 'description', NULL),
        IF(now.stars IS DISTINCT FROM was.stars, 'stars', NULL),
        IF(now.forks IS DISTINCT FROM was.forks, 'forks', NULL),
        IF(now.open_issues IS DISTINCT FROM was.open_issues, 'open_issues', NULL),
        IF(now.watchers IS DISTINCT FROM was.watchers, 'watchers', NULL),
        IF(now.language IS DISTINCT FROM was.language, 'language', NULL),
        IF(now.topics IS DISTINCT FROM was.topics, 'topics', NULL),
        IF(now.license IS DISTINCT FROM was.license, 'license', NULL),
        IF(now.homepage IS DISTINCT FROM was.homepage, 'homepage', NULL),
        IF(now.size_kb IS DISTINCT FROM was.size_kb, 'size_kb', NULL),
        IF(now.default_branch IS DISTINCT FROM was.default_branch, 'default_branch', NULL),
        IF(now.archived IS DISTINCT FROM was.archived, 'archived', NULL),
        IF(now.is_fork IS DISTINCT FROM was.is_fork, 'is_fork', NULL),
        IF(now.html_url IS DISTINCT FROM was.html_url, 'html_url', NULL),
        IF(now.created_at IS DISTINCT FROM was.created_at, 'created_at', NULL),
        IF(now.pushed_at IS DISTINCT FROM was.pushed_at, 'pushed_at', NULL),
        IF(now.updated_at IS DISTINCT FROM was.updated_at, 'updated_at', NULL),
        IF(now.source_synced_at IS DISTINCT FROM was.source_synced_at, 'source_synced_at', NULL),
        IF(now.eco_synced_at IS DISTINCT FROM was.eco_synced_at, 'eco_synced_at', NULL),
        IF(now.eco_language IS DISTINCT FROM was.eco_language, 'eco_language', NULL),
        IF(now.eco_license IS DISTINCT FROM was.eco_license, 'eco_license', NULL),
        IF(now.eco_topics IS DISTINCT FROM was.eco_topics, 'eco_topics', NULL),
        IF(now.eco_dependencies IS DISTINCT FROM was.eco_dependencies, 'eco_dependencies', NULL),
        IF(now.eco_subscribers IS DISTINCT FROM was.eco_subscribers, 'eco_subscribers', NULL),
        IF(now.eco_total_commits IS DISTINCT FROM was.eco_total_commits, 'eco_total_commits', NULL),
        IF(now.eco_total_committers IS DISTINCT FROM was.eco_total_committers, 'eco_total_committers', NULL),
        IF(now.eco_dds IS DISTINCT FROM was.eco_dds, 'eco_dds', NULL),
        IF(now.eco_tags_count IS DISTINCT FROM was.eco_tags_count, 'eco_tags_count', NULL),
        IF(now.eco_files IS DISTINCT FROM was.eco_files, 'eco_files', NULL),
        IF(now.eco_scorecard_score IS DISTINCT FROM was.eco_scorecard_score, 'eco_scorecard_score', NULL)
    ], lambda name: name IS NOT NULL) AS changed_columns,
    * EXCLUDE (since, status, now, was)
FROM writes WHERE since > -(2 ** 70)::hugeint
