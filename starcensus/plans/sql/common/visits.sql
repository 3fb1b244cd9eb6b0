-- uses: items
landed_pages AS (
    SELECT * FROM search_pages WHERE is_window
    QUALIFY seq = max(seq) OVER (PARTITION BY run_id, request_key, page)
),
first_pages AS (
    SELECT *, IF(probe, 1, least(greatest(1, ceil(least(total_count, 1000) / 100)), min(page)
        FILTER (page > 1 AND len(listed) = 0) OVER (PARTITION BY run_id, request_key)))::int AS needed
    FROM landed_pages QUALIFY page = 1
),
visits AS (
    SELECT v.run_id, v.request_key, v.star_min, v.star_max, v.date_min, v.date_max, v.total_count,
        IF(v.probe, 'split', IF(count(DISTINCT p.page) = needed, 'done', 'open')) AS state,
        IF(v.probe, NULL, needed) AS pages_needed,
        IF(v.probe, NULL, count(repo_id))::int AS fetched,
        IF(v.probe, NULL, count(DISTINCT repo_id))::int AS distinct_ids,
        max(p.seq) AS last_seq, v.fetched_at AS first_fetched_at,
        max(p.fetched_at) AS last_fetched_at, bool_or(p.incomplete_results) AS incomplete
    FROM first_pages v
    JOIN landed_pages p
        ON p.run_id = v.run_id AND p.request_key = v.request_key AND p.page BETWEEN 1 AND needed
    LEFT JOIN items ON items.seq = p.seq
    GROUP BY 1, 2, 3, 4, 5, 6, 7, v.probe, needed, v.fetched_at
)
