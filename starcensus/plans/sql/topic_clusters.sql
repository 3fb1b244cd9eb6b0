-- uses: carried
WITH RECURSIVE links AS (
    SELECT topic, related FROM partners WHERE together >= 2 AND 10 * together >= either
), reached(origin, topic) AS (
    SELECT topic, topic FROM links
    UNION SELECT origin, related FROM reached JOIN links USING (topic) WHERE origin < related
)
SELECT topic, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size, degree AS links
FROM (SELECT topic, min(origin) AS cluster FROM reached GROUP BY topic)
JOIN (SELECT topic, count(*) AS degree FROM links GROUP BY topic) USING (topic)
