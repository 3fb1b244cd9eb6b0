-- uses: bands, leaves
-- Grows the tree wherever a recorded window lies inside, then completes it from the bottom.
WITH RECURSIVE recorded AS (
    SELECT [star_min, star_max, date_min - date '2007-01-01', date_max - date '2007-01-01'] AS node,
        coalesce(total_count, 0)::bigint AS total_count
    FROM marked WHERE done_at IS NOT NULL
), nodes AS (
    SELECT [lo, hi, 0, date '2026-06-30' - date '2007-01-01'] AS node, NULL::bigint[] AS parent
    FROM bands
    UNION ALL
    SELECT unnest(IF(
        n[1] < n[2],
        [[n[1], (n[1] + n[2]) // 2, n[3], n[4]], [(n[1] + n[2]) // 2 + 1, n[2], n[3], n[4]]],
        [[n[1], n[2], n[3], (n[3] + n[4]) // 2], [n[1], n[2], (n[3] + n[4]) // 2 + 1, n[4]]]
    )), n
    FROM (SELECT node AS n FROM nodes)
    SEMI JOIN recorded r ON r.node[1] BETWEEN n[1] AND n[2] AND r.node[2] <= n[2]
        AND r.node[3] >= n[3] AND r.node[4] <= n[4] AND r.node != n
    WHERE n[1] < n[2] OR n[3] < n[4]
), complete AS (
    SELECT 0 AS pass, node, parent, total_count FROM nodes JOIN recorded USING (node)
    UNION ALL (
        WITH so_far AS (SELECT * FROM complete WHERE pass < 40)
        SELECT pass + 1, node, parent, total_count FROM so_far SEMI JOIN recorded USING (node)
        UNION ALL
        SELECT pass + 1, nodes.node, nodes.parent, sum(total_count)::bigint
        FROM so_far JOIN nodes ON nodes.node = so_far.parent
        WHERE nodes.node NOT IN (SELECT node FROM recorded)
        GROUP BY ALL HAVING count(*) = 2
    )
)
SELECT node[1]::int AS star_min, node[2]::int AS star_max,
    date '2007-01-01' + node[3]::int AS date_min, date '2007-01-01' + node[4]::int AS date_max,
    total_count
FROM complete ANTI JOIN recorded USING (node) WHERE pass = 40
