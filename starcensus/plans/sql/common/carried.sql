-- uses: catalog
carried AS (
    SELECT DISTINCT * FROM (SELECT repo_id, stars, created_at, unnest(topics) AS topic FROM catalog)
    WHERE topic != ''
),
carriers AS (SELECT topic, count(*) AS repos FROM carried GROUP BY topic),
partners AS (
    SELECT pairs.*, own.repos + other.repos - together AS either
    FROM (
        SELECT a.topic, b.topic AS related, count(*) AS together
        FROM carried a JOIN carried b ON a.repo_id = b.repo_id AND a.topic != b.topic
        GROUP BY ALL
    ) pairs
    JOIN carriers own ON own.topic = pairs.topic
    JOIN carriers other ON other.topic = pairs.related
)
