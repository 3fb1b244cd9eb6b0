-- uses: ranking
SELECT (row_number() OVER (
        ORDER BY stars DESC, full_name, forks, language, description, html_url, topics
    ))::int AS rank,
    * EXCLUDE (place, repo_id), count(*) OVER () AS total
FROM ranking
WHERE language = 'Pyrel' AND list_contains(topics, 'web')
    AND list_bool_or([text ILIKE '%front%' FOR text IN [full_name, description] || topics])
QUALIFY rank <= 40
