-- uses: matches
WITH pages AS (
    SELECT search_id, list(stars ORDER BY place) AS page_stars,
        IF(count(*) = 40, max(place), NULL) AS last_place,
        IF(count(*) = 40, min(stars), NULL) AS last_stars
    FROM (
        FROM matches QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY place) <= 40
    ) GROUP BY search_id
)
SELECT search_id, (SELECT count(*) FROM ranking) AS index_rows,
    coalesce(page_stars, []) AS page_stars,
    coalesce(last_place, (SELECT count(*) FROM ranking)) AS stop_row,
    (SELECT count(*) FROM ranking WHERE stars >= coalesce(last_stars, stars)) AS rows_needed
FROM saved_searches LEFT JOIN pages USING (search_id)
