-- uses: bands
-- The halving tree, grown level by level, for the search cap and for the cap of the shards.
caps(purpose, cap) AS (
    SELECT 'search', 1000 UNION ALL SELECT 'shards', ceil(count(*) / 256)::bigint FROM population
),
grown AS (
    SELECT purpose, cap, lo AS star_min, hi AS star_max, date '2007-01-01' AS date_min,
        date '2026-06-30' AS date_max, lo AS band_lo, 0 AS depth, false AS under_done
    FROM bands, caps
    UNION ALL
    SELECT purpose, cap,
        IF(upper AND star_min < star_max, (star_min + star_max) // 2 + 1, star_min),
        IF(upper, star_max, (star_min + star_max) // 2),
        IF(upper AND star_min = star_max, date_min + ((date_max - date_min) // 2)::int + 1, date_min),
        IF(upper OR star_min < star_max, date_max, date_min + ((date_max - date_min) // 2)::int),
        band_lo, depth + 1, under_done OR done_at IS NOT NULL
    FROM grown node
    LEFT JOIN crawl_windows USING (star_min, star_max, date_min, date_max),
        (VALUES (false), (true)) AS half(upper)
    WHERE (star_min < star_max OR date_min < date_max) AND cap < (
        SELECT count(*) FROM population
        WHERE stars BETWEEN node.star_min AND node.star_max
            AND day BETWEEN node.date_min AND node.date_max
    )
),
tree AS (
    SELECT *, total_count > cap AND (star_min < star_max OR date_min < date_max) AS interior
    FROM (
        SELECT node.*, under_done OR done_at IS NOT NULL AS finished, (
            SELECT count(*) FROM population
            WHERE stars BETWEEN node.star_min AND node.star_max
                AND day BETWEEN node.date_min AND node.date_max
        ) AS total_count
        FROM grown node LEFT JOIN crawl_windows USING (star_min, star_max, date_min, date_max)
    )
)
