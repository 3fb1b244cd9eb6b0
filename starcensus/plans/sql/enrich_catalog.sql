-- uses: catalog, answers
WITH due AS (
    SELECT full_name, COLUMNS('^eco_') FROM last_answers
    WHERE full_name IN (SELECT full_name FROM catalog WHERE eco_synced_at IS NULL)
)
SELECT * FROM catalog ANTI JOIN due USING (full_name)
UNION ALL BY NAME
SELECT * FROM (SELECT COLUMNS(lambda c: c NOT LIKE 'eco%'), eco_dependencies FROM catalog)
JOIN due USING (full_name)
