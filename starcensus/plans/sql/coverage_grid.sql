-- uses: grid
SELECT lo, hi, label, month, repos, round(least(share, 1) * 100) / 100 AS cov FROM grid
