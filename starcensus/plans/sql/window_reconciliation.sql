-- uses: bands, leaves
SELECT *, (total_count::bigint - fetched) * (total_count > fetched)::int AS lost,
    stored - fetched AS drift, coalesce(total_count, 0) > 1000 AS truncated
FROM (
    SELECT star_min, star_max, date_min, date_max, total_count, fetched, (
        SELECT count(*) FROM placed
        WHERE stars BETWEEN star_min AND star_max AND day BETWEEN date_min AND date_max
    ) AS stored
    FROM leaves
)
