-- uses: leaves
WITH solid AS (
    SELECT row_number() OVER () AS id, * FROM marked_leaves
    WHERE star_min <= star_max AND date_min <= date_max
)
SELECT a.star_min, a.star_max, a.date_min, a.date_max, count(*) AS "overlaps",
    max((least(a.star_max, b.star_max)::bigint - greatest(a.star_min, b.star_min) + 1)
        * (least(a.date_max, b.date_max) - greatest(a.date_min, b.date_min) + 1)) AS largest_shared,
    bool_or(b.star_min <= a.star_min AND a.star_max <= b.star_max
        AND b.date_min <= a.date_min AND a.date_max <= b.date_max) AS redundant
FROM solid a JOIN solid b ON a.star_min <= b.star_max AND b.star_min <= a.star_max
    AND a.date_min <= b.date_max AND b.date_min <= a.date_max AND a.id != b.id
GROUP BY ALL
