-- Both stored catalogs in the current schema, with list text as arrays.
stored_rows AS (
    SELECT *, list_transform([topics, eco_topics, eco_files], lambda text: CASE
        WHEN NOT json_valid(text) OR regexp_matches(text, ',\s*\]\s*$') THEN NULL
        WHEN json_type(text) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(text, '$[*]'))
        THEN list_transform(json_extract_string(text, '$[*]'), lambda entry: coalesce(entry, ''))
    END) AS lists
    FROM (SELECT *, true AS is_current FROM repos
          UNION ALL BY NAME SELECT *, false AS is_current FROM repos_legacy)
),
migrated AS (
    SELECT * EXCLUDE (lists)
        REPLACE (lists[1] AS topics, lists[2] AS eco_topics, lists[3] AS eco_files)
    FROM stored_rows
),
catalog AS (SELECT * EXCLUDE (is_current) FROM migrated WHERE is_current),
old_catalog AS (SELECT * EXCLUDE (is_current) FROM migrated WHERE NOT is_current)
