WITH stored AS (
    SELECT 'repos' AS table_name, repo_id::varchar AS key, stars AS value FROM repos
    UNION ALL
    SELECT 'crawl_windows', concat_ws(' ', star_min, star_max, date_min, date_max), fetched
    FROM crawl_windows
), arrived AS (
    SELECT 'repos' AS table_name, id::varchar AS key, stargazers_count AS value, hit_id AS serial,
        true AS sets_value
    FROM search_hits
    UNION
    SELECT 'crawl_windows', concat_ws(' ', star_min, star_max, date_min, date_max), fetched, mark_id,
        NOT interior
    FROM window_marks
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY serial) AS place,
        count(*) OVER (PARTITION BY table_name) AS n
    FROM arrived
), writes AS (
    SELECT *, CASE WHEN place <= n // 3 THEN 1 WHEN place <= 2 * n // 3 THEN 2 ELSE 3 END AS in_run
    FROM placed
    UNION ALL BY NAME SELECT *, true AS sets_value, 0 AS place, 0 AS in_run FROM stored
), runs AS (
    FROM (VALUES (1), (2), (3)) numbers(run), (VALUES ('repos'), ('crawl_windows')) tables(table_name)
), keys AS (
    SELECT run, table_name, key, min(in_run) AS first_run, max(in_run) AS last_run,
        last(value ORDER BY place) FILTER (sets_value) AS value
    FROM runs JOIN writes USING (table_name) WHERE in_run <= run GROUP BY run, table_name, key
)
SELECT run, table_name, count(key) AS live_rows, count(key) FILTER (first_run = run) AS inserted,
    count(key) FILTER (first_run < run AND last_run = run) AS superseded,
    coalesce(sum(value), 0)::bigint AS control_total, count(key) AS stored_rows
FROM runs LEFT JOIN keys USING (run, table_name) GROUP BY run, table_name
