-- uses: tree
SELECT star_min, star_max, date_min, date_max, band_lo, depth, total_count, interior,
    total_count > cap AND NOT interior AS truncated
FROM tree WHERE purpose = 'search'
