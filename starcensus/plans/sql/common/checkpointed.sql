-- uses: visits
splits AS (
    SELECT *, floor((star_min::bigint + star_max) / 2)::int AS star,
        date_min + ((date_max - date_min) // 2)::int AS day,
        IF(star_min < star_max, concat_ws(' ', star_min, star, date_min, date_max),
            concat_ws(' ', star_min, star_max, date_min, day)) AS lower_half,
        IF(star_min < star_max, concat_ws(' ', star + 1, star_max, date_min, date_max),
            concat_ws(' ', star_min, star_max, day + 1, date_max)) AS upper_half,
        concat_ws(' ', star_min, star_max, date_min, date_max) AS node
    FROM visits WHERE state = 'split'
), settled(node) USING KEY (node) AS (
    SELECT DISTINCT concat_ws(' ', star_min, star_max, date_min, date_max) FROM (
        SELECT * FROM visits WHERE state = 'done'
        UNION ALL BY NAME SELECT * FROM crawl_windows WHERE done_at IS NOT NULL
    )
    UNION
    SELECT node FROM splits
    WHERE lower_half IN (FROM recurring.settled) AND upper_half IN (FROM recurring.settled)
        AND node NOT IN (FROM recurring.settled) AND EXISTS (FROM settled)
), writes AS (
    SELECT *, -(2 ** 70)::hugeint AS last_seq FROM crawl_windows
    UNION ALL BY NAME
    SELECT *, last_fetched_at AS done_at, false AS interior FROM visits WHERE state = 'done'
    UNION ALL BY NAME
    SELECT *, last_fetched_at AS done_at, true AS interior FROM splits
    WHERE lower_half IN (FROM settled) AND upper_half IN (FROM settled)
), checkpointed AS (
    SELECT star_min, star_max, date_min, date_max,
        last(total_count ORDER BY last_seq) AS total_count,
        last(fetched ORDER BY last_seq) FILTER (state IS DISTINCT FROM 'split') AS fetched,
        last(done_at ORDER BY last_seq) AS done_at, last(interior ORDER BY last_seq) AS interior
    FROM writes GROUP BY ALL
)
