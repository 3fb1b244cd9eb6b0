-- uses: ranking
SELECT repo_id, stars, place AS rank,
    IF(language = '', NULL, row_number() OVER (PARTITION BY language ORDER BY place)) AS language_rank,
    (rank() OVER (ORDER BY stars) - 1) / count(*) OVER () AS share_below
FROM ranking
