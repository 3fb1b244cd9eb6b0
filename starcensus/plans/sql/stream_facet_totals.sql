-- uses: ranking, last_hits
SELECT facet, value, count(*) AS repos, sum(stars)::bigint AS stars
FROM (
    SELECT facet, value, stars FROM facets ANTI JOIN last_hits USING (repo_id)
    UNION ALL SELECT 'language', language, stars FROM last_hits
    UNION ALL SELECT 'topic', unnest(topics), stars FROM last_hits
) WHERE value != '' GROUP BY ALL
