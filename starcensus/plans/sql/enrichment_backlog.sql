-- uses: attempts, bands
SELECT band_lo, count(*) AS repos, count(*) FILTER (waits) AS pending,
    count(*) FILTER (waits AND has_answer) AS answered,
    count(*) FILTER (waits AND tried AND NOT has_answer) AS failing,
    count(*) FILTER (waits AND NOT tried) AS untried
FROM (
    SELECT band_lo, eco_synced_at IS NULL AS waits,
        full_name IN (SELECT request_key FROM attempts WHERE source = 'enrich') AS tried,
        full_name IN (SELECT request_key FROM attempts WHERE answered) AS has_answer
    FROM placed
) GROUP BY band_lo
