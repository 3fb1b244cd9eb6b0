-- uses: bands
SELECT repo_id, full_name, stars, day AS created_on, band_lo, hi AS band_hi, priority
FROM population JOIN bands ON lo = band_lo
