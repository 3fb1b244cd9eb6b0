-- uses: carried
WITH RECURSIVE subsets AS (
    SELECT repo_id, stars, [topic] AS topics FROM carried
    UNION ALL
    SELECT repo_id, subsets.stars, list_append(topics, topic)
    FROM subsets JOIN carried USING (repo_id) WHERE len(topics) < 4 AND topic > topics[-1]
)
SELECT topics, len(topics)::int AS size, count(*) AS repos, coalesce(sum(stars), 0)::bigint AS stars
FROM subsets WHERE len(topics) > 1 GROUP BY topics
HAVING count(*) >= 3 AND count(*) >= (SELECT count(DISTINCT repo_id) FROM carried) / 2000
