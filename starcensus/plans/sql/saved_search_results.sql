-- uses: matches
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY place))::int AS rank,
    repo_id, full_name, stars
FROM matches QUALIFY rank <= 40
