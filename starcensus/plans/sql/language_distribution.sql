SELECT (row_number() OVER (ORDER BY count(*) DESC, language))::int AS rank, language,
    count(*) AS repos, coalesce(sum(stars), 0)::bigint AS stars,
    count(*) / max(count(*)) OVER () AS share
FROM repos WHERE language != '' GROUP BY language QUALIFY rank <= 40
