-- uses: catalog, last_hits
SELECT *, 'kept' AS action FROM catalog ANTI JOIN last_hits USING (repo_id)
UNION ALL BY NAME
SELECT * REPLACE (coalesce(action, 'inserted') AS action)
FROM last_hits
LEFT JOIN (SELECT repo_id, COLUMNS('^eco_'), 'updated' AS action FROM catalog) USING (repo_id)
