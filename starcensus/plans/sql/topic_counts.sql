-- uses: ranking
SELECT (row_number() OVER (ORDER BY count(*) DESC, value))::int AS rank, value AS topic,
    count(*) AS repos, sum(stars)::bigint AS stars
FROM facets WHERE facet = 'topic' GROUP BY value QUALIFY rank <= 100
