WITH slotted AS (
    SELECT DISTINCT seq, source, request_key, status IS NULL OR status >= 500 AS failed,
        time_bucket(INTERVAL 5 MINUTE, fetched_at) AS slot
    FROM fetch_log
), bad AS (
    SELECT source, slot,
        lag(slot) OVER (PARTITION BY source ORDER BY slot) + INTERVAL 5 MINUTE AS last_end
    FROM slotted GROUP BY source, slot HAVING avg(failed::int) >= 0.5
), episodes AS (
    SELECT source, slot,
        max(slot) FILTER (slot IS DISTINCT FROM last_end) OVER (PARTITION BY source ORDER BY slot)
            AS started_at
    FROM bad
)
SELECT source, started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, count(*) AS attempts,
    count(*) FILTER (failed) AS errors, count(DISTINCT request_key) FILTER (failed) AS keys_hit
FROM slotted JOIN episodes USING (source, slot)
GROUP BY source, started_at
