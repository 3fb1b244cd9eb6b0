SELECT (row_number() OVER (ORDER BY sum(stars) DESC NULLS LAST, language NULLS LAST))::int AS rank,
    language, count(*) AS repos, sum(stars)::bigint AS stars
FROM repos GROUP BY language QUALIFY rank <= 20
