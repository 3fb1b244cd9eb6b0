-- uses: catalog
ranking AS (
    SELECT row_number() OVER (ORDER BY coalesce(stars, 0) DESC, full_name, repo_id) AS place,
        repo_id, full_name, coalesce(stars, 0) AS stars, coalesce(forks, 0) AS forks,
        coalesce(language, '') AS language, coalesce(description, '') AS description,
        coalesce(html_url, '') AS html_url, coalesce(topics, []) AS topics
    FROM catalog
),
facets AS (
    SELECT * FROM (
        SELECT place, repo_id, full_name, stars, 'language' AS facet, language AS value FROM ranking
        UNION ALL SELECT place, repo_id, full_name, stars, 'topic', unnest(topics) FROM ranking
    ) WHERE value != ''
)
