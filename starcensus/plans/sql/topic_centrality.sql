-- uses: carried
WITH RECURSIVE strengths AS (
    SELECT topic, sum(together)::bigint AS strength, count(*) OVER () AS n FROM partners GROUP BY topic
), scores(iteration, topic, score) AS (
    SELECT 0, topic, 1 / n FROM strengths
    UNION ALL
    SELECT iteration + 1, related, 0.15 / n + 0.85 * sum(score * together / strength)
    FROM scores JOIN strengths USING (topic) JOIN partners USING (topic)
    WHERE iteration < 20 GROUP BY iteration, related, n
)
SELECT topic, strength, score FROM scores JOIN strengths USING (topic) WHERE iteration = 20
