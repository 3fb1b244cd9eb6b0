WITH RECURSIVE borne AS (
    SELECT * FROM (
        SELECT repo_id, full_name FROM repos UNION SELECT repo_id, full_name FROM repos_legacy
        UNION SELECT id, full_name FROM search_hits
    ) WHERE full_name != ''
), reached(origin, repo_id) AS (
    SELECT repo_id, repo_id FROM borne
    UNION
    SELECT origin, other.repo_id
    FROM (SELECT DISTINCT origin, full_name FROM reached JOIN borne USING (repo_id))
    JOIN borne other USING (full_name) WHERE origin < other.repo_id
), members AS (
    SELECT * FROM (SELECT repo_id, min(origin) AS lineage_id FROM reached GROUP BY repo_id)
    JOIN borne USING (repo_id)
)
SELECT repo_id, lineage_id, lineage_repos, lineage_names, count(*) AS own_names
FROM members JOIN (
    SELECT lineage_id, count(DISTINCT repo_id) AS lineage_repos,
        count(DISTINCT full_name) AS lineage_names
    FROM members GROUP BY lineage_id
) USING (lineage_id)
WHERE lineage_repos > 1 OR lineage_names > 1 GROUP BY ALL
