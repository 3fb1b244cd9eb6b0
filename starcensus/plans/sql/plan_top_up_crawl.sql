-- uses: bands, leaves
WITH parts AS (
    SELECT lo, greatest(star_min, lo) AS a, least(star_max, hi) AS b,
        greatest(date_min, DATE '2007-01-01') AS c, least(date_max, DATE '2026-08-01') AS d
    FROM marked_leaves, bands WHERE a <= b AND c <= d
), strips AS (
    SELECT lo, edge, lead(edge) OVER along AS next_edge, row_number() OVER along AS strip
    FROM (SELECT lo, unnest([a, b + 1]) AS edge FROM parts UNION SELECT lo, unnest([lo, hi + 1]) FROM bands)
    WINDOW along AS (PARTITION BY lo ORDER BY edge) QUALIFY next_edge IS NOT NULL
), stretches AS (
    SELECT *, c - 1 AS date_max, 1 + coalesce(max(d) OVER (
        PARTITION BY lo, strip ORDER BY c ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), DATE '2006-12-31') AS date_min
    FROM (
        SELECT strips.*, c, d FROM strips JOIN parts ON strips.lo = parts.lo AND edge BETWEEN a AND b
        UNION SELECT *, DATE '2026-08-02', DATE '2026-08-02' FROM strips
    )
    QUALIFY date_min <= date_max
), gaps AS (
    SELECT lo, min(edge) AS star_min, max(next_edge) - 1 AS star_max, date_min, date_max
    FROM (SELECT *, strip - row_number() OVER (PARTITION BY lo, date_min, date_max ORDER BY strip) AS series
          FROM stretches)
    GROUP BY lo, date_min, date_max, series
)
SELECT star_min, star_max, date_min, date_max,
    row_number() OVER (ORDER BY lo DESC, star_min, date_min) AS priority,
    (star_max - star_min + 1) * (date_max - date_min + 1) AS area,
    (SELECT count(*) FROM placed WHERE is_fork IS NOT TRUE AND stars BETWEEN star_min AND star_max
        AND day BETWEEN date_min AND date_max) AS known_repos
FROM gaps
