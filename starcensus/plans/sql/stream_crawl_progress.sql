-- uses: bands, leaves
SELECT band_lo, count(*) AS windows_done, coalesce(sum(total_count), 0)::bigint AS reported,
    coalesce(sum(fetched), 0)::bigint AS fetched,
    coalesce(sum(total_count::bigint - fetched) FILTER (total_count > fetched), 0)::bigint AS lost,
    max(done_at) AS last_done_at
FROM (SELECT *, coalesce((SELECT max(lo) FROM bands WHERE lo <= star_min), 0) AS band_lo
      FROM marked_leaves)
GROUP BY band_lo
