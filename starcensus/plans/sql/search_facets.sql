-- uses: matches
SELECT search_id, facet,
    (row_number() OVER (PARTITION BY search_id, facet ORDER BY count(*) DESC, value))::int AS rank,
    value, count(*) AS repos
FROM matches JOIN (SELECT DISTINCT * FROM facets) USING (repo_id)
GROUP BY search_id, facet, value QUALIFY rank <= IF(facet = 'language', 12, 16)
