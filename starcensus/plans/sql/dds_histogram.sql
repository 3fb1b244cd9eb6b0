SELECT bucket::int AS bucket, bucket / 5 AS lo, (bucket + 1) / 5 AS hi, count(repo_id) AS repos,
    count(repo_id) / greatest(max(count(repo_id)) OVER (), 1) AS share
FROM range(5) AS buckets(bucket)
LEFT JOIN repos ON eco_subscribers IS NOT NULL AND isfinite(eco_dds)
    AND bucket = least(4, greatest(0, floor(eco_dds / 0.2::double)))
GROUP BY bucket
