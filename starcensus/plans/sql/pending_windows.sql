-- uses: tree
SELECT star_min, star_max, date_min, date_max, total_count, interior,
    IF(interior OR total_count = 0, 1, ceil(least(total_count, 1000) / 100))::int AS requests
FROM tree WHERE purpose = 'search' AND NOT finished
