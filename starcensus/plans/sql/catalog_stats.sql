-- uses: leaves
SELECT count(*) AS total_repos, count(eco_synced_at) AS enriched,
    count(*) - count(eco_synced_at) AS pending, count(*) FILTER (is_fork) AS forks,
    coalesce(min(stars), 0) AS min_stars, coalesce(max(stars), 0) AS max_stars,
    (SELECT count(*) FROM leaves) AS windows_done
FROM repos
