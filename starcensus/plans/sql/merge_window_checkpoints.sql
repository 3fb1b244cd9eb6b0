-- uses: leaves
WITH last_leaf_marks AS (
    SELECT * FROM window_marks WHERE NOT interior
    QUALIFY row_number() OVER (
        PARTITION BY star_min, star_max, date_min, date_max ORDER BY mark_id DESC
    ) = 1
)
SELECT marked.* REPLACE (IF(mark_id IS NULL, crawl_windows.fetched, last_leaf_marks.fetched) AS fetched)
FROM marked
LEFT JOIN last_leaf_marks USING (star_min, star_max, date_min, date_max)
LEFT JOIN crawl_windows USING (star_min, star_max, date_min, date_max)
