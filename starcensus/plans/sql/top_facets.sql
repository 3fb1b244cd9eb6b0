-- uses: ranking
SELECT facet, value, count(*) AS repos,
    (row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, value))::int AS rank,
    rank <= IF(facet = 'language', 12, 16) AS shown
FROM facets WHERE place <= 1000 GROUP BY facet, value
