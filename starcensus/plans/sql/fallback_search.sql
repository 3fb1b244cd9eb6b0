-- uses: matches
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY place))::int AS rank,
    repo_id, full_name, stars, count(*) OVER (PARTITION BY search_id) AS total
FROM candidates WHERE place <= 1000 AND (in_text OR in_stored_topic) QUALIFY rank <= 40
