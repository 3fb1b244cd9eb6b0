-- uses: catalog, answers
SELECT repo_id, full_name, COLUMNS(lambda c: c LIKE 'eco%' AND c != 'eco_dependencies')
FROM catalog ANTI JOIN last_answers USING (full_name)
UNION ALL BY NAME
SELECT * EXCLUDE (seq, status)
FROM (SELECT repo_id, full_name FROM catalog) JOIN last_answers USING (full_name)
