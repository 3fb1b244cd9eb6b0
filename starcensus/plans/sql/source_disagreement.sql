-- uses: catalog
SELECT * FROM (
    SELECT repo_id,
        (language != '' AND eco_language != '' AND language != eco_language) IS TRUE
            AS language_differs,
        (license != '' AND eco_license != '' AND lower(license) != lower(eco_license)) IS TRUE
            AS license_differs,
        coalesce(list_sort(list_distinct(
            [t FOR t IN topics IF t != '' AND NOT list_contains(eco_topics, t)]
        )), []) AS only_search,
        coalesce(list_sort(list_distinct(
            [t FOR t IN eco_topics IF t != '' AND NOT list_contains(topics, t)]
        )), []) AS only_eco
    FROM catalog WHERE eco_synced_at IS NOT NULL
) WHERE language_differs OR license_differs OR len(only_search) > 0 OR len(only_eco) > 0
