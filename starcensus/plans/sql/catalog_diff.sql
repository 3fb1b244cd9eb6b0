-- uses: catalog
SELECT * FROM (
    SELECT repo_id,
        IF(o.repo_id IS NULL, 'added', IF(n.repo_id IS NULL, 'removed', 'changed')) AS change,
        list_filter([
            IF(o.full_name IS DISTINCT FROM n.full_name, 'full_name', NULL),
            IF(o.stars IS DISTINCT FROM n.stars, 'stars', NULL),
            IF(o.language IS DISTINCT FROM n.language, 'language', NULL),
            IF(o.license IS DISTINCT FROM n.license, 'license', NULL),
            IF(o.archived IS DISTINCT FROM n.archived, 'archived', NULL),
            IF(list_has_all(coalesce(o.topics, []), coalesce(n.topics, []))
               AND list_has_all(coalesce(n.topics, []), coalesce(o.topics, [])), NULL, 'topics')
        ], lambda c: c IS NOT NULL AND o.repo_id = n.repo_id) AS changed_columns,
        o.full_name AS old_name, n.full_name AS new_name, n.stars::bigint - o.stars AS star_change
    FROM old_catalog o FULL JOIN catalog n USING (repo_id)
) WHERE change != 'changed' OR len(changed_columns) > 0
