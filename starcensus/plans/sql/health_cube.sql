-- uses: bands, catalog
SELECT language, band_lo, count(*) AS repos, count(*) FILTER (is_usable) AS usable,
    count(*) FILTER (is_usable AND list_contains(eco_files, 'security')) AS with_security,
    median(eco_dds) FILTER (is_usable AND isfinite(eco_dds)) AS dds_median,
    avg(eco_scorecard_score) FILTER (isfinite(eco_scorecard_score)) AS score_avg
FROM (SELECT * REPLACE (coalesce(language, '') AS language), eco_subscribers IS NOT NULL AS is_usable
      FROM catalog JOIN (SELECT repo_id, band_lo FROM placed) USING (repo_id))
GROUP BY CUBE (language, band_lo) HAVING count(*) > 0
