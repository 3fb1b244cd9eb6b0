-- uses: bands, leaves
-- Day by day, the star values that each leaf adds to those of the leaves that start before it.
WITH days AS (
    SELECT lo, hi, unnest(range(date '2007-01-01', date '2026-09-01', INTERVAL 1 DAY))::date AS day
    FROM bands
), slices AS (
    SELECT lo, day, greatest(star_min, lo) AS low, least(star_max, hi) AS high,
        max(high) OVER (
            PARTITION BY lo, day ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
    FROM (SELECT * FROM bands JOIN marked_leaves ON greatest(star_min, lo) <= least(star_max, hi))
    JOIN days USING (lo, hi)
    WHERE day BETWEEN date_min AND date_max
), points AS (
    SELECT lo, day, sum(greatest(0, high - greatest(low - 1, reached))) AS covered,
        sum(high - low + 1) AS summed
    FROM slices GROUP BY ALL
)
SELECT lo, strftime(day, '%Y-%m') AS month, sum(hi - lo + 1)::bigint AS area,
    coalesce(sum(covered), 0)::bigint AS covered, coalesce(sum(summed), 0)::bigint AS summed
FROM days LEFT JOIN points USING (lo, day) GROUP BY ALL
