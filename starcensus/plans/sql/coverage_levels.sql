-- uses: grid
SELECT lo, month, repos,
    IF(repos = 0, 0, least(4, greatest(1, ceil(4 * ln(repos + 1) / ln(max(repos) OVER () + 1)))))::int
        AS level,
    CASE
        WHEN repos > 0 THEN 'populated'
        WHEN round(share * 100) >= 50 THEN 'scanned'
        WHEN round(share * 100) > 0 THEN 'partial'
        ELSE 'uncrawled'
    END AS state
FROM grid
