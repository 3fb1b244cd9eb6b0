-- uses: checkpointed
WITH RECURSIVE halves AS (
    SELECT node AS parent, unnest([lower_half, upper_half]) AS half FROM splits
), marked AS (
    SELECT *, concat_ws(' ', star_min, star_max, date_min, date_max) AS node FROM checkpointed
), visited AS (
    SELECT concat_ws(' ', star_min, star_max, date_min, date_max) AS node, list(state) AS states
    FROM visits GROUP BY ALL
), covered(node) AS (
    SELECT node FROM marked WHERE done_at IS NOT NULL
    UNION SELECT half FROM halves JOIN covered ON parent = node
), known AS (
    SELECT node, split(node, ' ') AS bounds
    FROM (SELECT node FROM marked UNION SELECT node FROM visited UNION SELECT half FROM halves)
)
SELECT bounds[1]::int AS star_min, bounds[2]::int AS star_max,
    bounds[3]::date AS date_min, bounds[4]::date AS date_max,
    CASE
        WHEN done_at IS NOT NULL THEN IF(interior, 'interior', 'leaf')
        WHEN node IN (FROM covered) THEN 'skipped'
        WHEN 'split' IN states THEN 'waiting'
        WHEN 'open' IN states THEN 'open'
        ELSE 'unvisited'
    END AS state,
    total_count, fetched
FROM known LEFT JOIN marked USING (node) LEFT JOIN visited USING (node)
