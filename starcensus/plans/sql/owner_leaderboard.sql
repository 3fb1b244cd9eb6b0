WITH owned AS (
    SELECT owner, full_name, language, coalesce(stars, 0) AS starred,
        row_number() OVER (PARTITION BY owner ORDER BY starred DESC, full_name) AS place,
        count(*) OVER (PARTITION BY owner, language) AS in_language
    FROM repos WHERE owner != ''
)
SELECT owner, row_number() OVER (ORDER BY sum(starred) DESC, owner) AS rank, count(*) AS repos,
    sum(starred)::bigint AS stars, arg_min(full_name, place) AS top_repo,
    first(language ORDER BY in_language DESC, language) FILTER (language != '') AS main_language,
    (count(*) FILTER (starred >= place))::int AS h_index
FROM owned GROUP BY owner
