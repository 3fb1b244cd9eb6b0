-- uses: attempts
keyed_pages AS (
    SELECT *, regexp_extract(
            request_key,
            '^stars:(-?\d+)\.\.(-?\d+) fork:false created:(\d{4}-\d\d-\d\d)\.\.(\d{4}-\d\d-\d\d)$',
            ['a', 'b', 'c', 'd']
        ) AS part,
        try_cast(part['a'] AS int) AS star_min, try_cast(part['b'] AS int) AS star_max,
        try_cast(part['c'] AS date) AS date_min, try_cast(part['d'] AS date) AS date_max,
        star_min + 0::bigint + star_max + (date_max - date_min) IS NOT NULL AS is_window,
        coalesce(try_cast(doc ->> 'total_count' AS int), 0) AS total_count,
        coalesce(try_cast(doc ->> 'incomplete_results' AS boolean), false) AS incomplete_results,
        json_extract(doc, '$.items[*]') AS listed
    FROM attempts WHERE source = 'search' AND valid
),
search_pages AS (
    SELECT *, (is_window AND page = 1 AND total_count > 1000
        AND (star_min < star_max OR date_min < date_max)) IS TRUE AS probe
    FROM keyed_pages
),
items AS (
    SELECT seq, (place - 1)::int AS position, total_count, incomplete_results, probe,
        coalesce((item ->> 'id')::bigint, 0) AS repo_id,
        coalesce(item ->> 'full_name', '') AS full_name,
        coalesce(item ->> '$.owner.login', '') AS owner,
        coalesce(item ->> 'name', '') AS name,
        coalesce(item ->> 'description', '') AS description,
        coalesce((item ->> 'stargazers_count')::int, 0) AS stars,
        coalesce((item ->> 'forks_count')::int, 0) AS forks,
        coalesce((item ->> 'open_issues_count')::int, 0) AS open_issues,
        coalesce((item ->> 'watchers_count')::int, 0) AS watchers,
        nullif(item ->> 'language', '') AS language,
        [coalesce(topic, '') FOR topic IN (item -> 'topics')::varchar[]] AS topics,
        nullif(item ->> '$.license.spdx_id', '') AS license,
        nullif(item ->> 'homepage', '') AS homepage,
        coalesce((item ->> 'size')::int, 0) AS size_kb,
        coalesce(item ->> 'default_branch', '') AS default_branch,
        coalesce((item ->> 'archived')::boolean, false) AS archived,
        coalesce((item ->> 'fork')::boolean, false) AS is_fork,
        coalesce(item ->> 'html_url', '') AS html_url,
        times[1] AS created_at, times[2] AS pushed_at, times[3] AS updated_at,
        fetched_at AS source_synced_at
    FROM (
        SELECT *, [
            nullif(make_timestamp(epoch_us(text::timestamptz)), timestamp '0001-01-01')
            FOR text IN json_extract_string(item, ['created_at', 'pushed_at', 'updated_at'])
        ] AS times
        FROM (SELECT seq, total_count, incomplete_results, probe, fetched_at,
                  unnest(listed) AS item, generate_subscripts(listed, 1) AS place
              FROM search_pages)
    )
),
last_items AS (
    SELECT * EXCLUDE (seq, position, total_count, incomplete_results, probe)
    FROM items WHERE NOT probe
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY seq DESC, position DESC) = 1
)
