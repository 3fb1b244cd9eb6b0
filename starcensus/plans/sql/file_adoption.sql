-- uses: catalog
WITH listing AS (SELECT * FROM catalog WHERE eco_subscribers IS NOT NULL AND len(eco_files) > 0)
SELECT kind, count(*) AS present,
    round(count(*) / (SELECT count(*) FROM listing) * 1000) / 1000 AS rate,
    (row_number() OVER (ORDER BY count(*) DESC, kind))::int AS rank
FROM (SELECT unnest(eco_files) AS kind FROM listing) WHERE kind != '' GROUP BY kind
