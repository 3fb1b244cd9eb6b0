-- uses: tree
SELECT repo_id, shards.*
FROM (
    SELECT (row_number() OVER (ORDER BY star_min, date_min))::int AS shard,
        star_min, star_max, date_min, date_max, total_count AS shard_rows,
        total_count > cap AS oversize
    FROM tree WHERE purpose = 'shards' AND NOT interior AND total_count > 0
) shards
JOIN population ON stars BETWEEN star_min AND star_max AND day BETWEEN date_min AND date_max
