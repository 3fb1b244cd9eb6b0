-- uses: ranking
SELECT facet, value, (row_number() OVER (PARTITION BY facet, value ORDER BY place))::int AS rank,
    repo_id, full_name, stars, count(*) OVER (PARTITION BY facet, value) AS total
FROM (SELECT DISTINCT * FROM facets) QUALIFY rank <= 40
