leaves AS (SELECT * FROM crawl_windows WHERE done_at IS NOT NULL AND interior IS NOT TRUE),
last_marks AS (
    SELECT * EXCLUDE (mark_id) FROM window_marks
    QUALIFY row_number() OVER (
        PARTITION BY star_min, star_max, date_min, date_max ORDER BY mark_id DESC
    ) = 1
),
marked AS (
    SELECT * FROM last_marks
    UNION ALL
    SELECT * FROM crawl_windows ANTI JOIN last_marks USING (star_min, star_max, date_min, date_max)
),
marked_leaves AS (SELECT * FROM marked WHERE done_at IS NOT NULL AND interior IS NOT TRUE)
