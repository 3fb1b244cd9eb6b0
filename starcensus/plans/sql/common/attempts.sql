-- The distinct log rows, each judged by the JSON type of every field that its source names.
parsed AS (
    SELECT *, IF(
        status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
        ), body, NULL
    ) AS doc
    FROM (SELECT DISTINCT * FROM fetch_log)
),
fields_by_kind AS (
    SELECT seq, MAP {
        'ARRAY': json_extract(doc, ['items']),
        'BOOLEAN': json_extract(doc, ['incomplete_results']),
        'int': json_extract(doc, ['total_count'])
    } AS fields
    FROM parsed WHERE source = 'search'
    UNION ALL
    SELECT seq, MAP {
        'OBJECT': json_extract(item, ['$', 'owner', 'license']),
        'ARRAY': json_extract(item, ['topics']),
        'BOOLEAN': json_extract(item, ['archived', 'fork']),
        'VARCHAR': json_extract(item, '$.topics[*]') || json_extract(item, [
            'full_name', 'name', 'description', '$.owner.login', 'language', '$.license.spdx_id',
            'homepage', 'default_branch', 'html_url'
        ]),
        'bigint': json_extract(item, ['id']),
        'int': json_extract(item, [
            'stargazers_count', 'forks_count', 'open_issues_count', 'watchers_count', 'size'
        ]),
        'time': json_extract(item, ['created_at', 'pushed_at', 'updated_at'])
    }
    FROM (SELECT seq, unnest(json_extract(doc, '$.items[*]')) AS item
          FROM parsed WHERE source = 'search')
    UNION ALL
    SELECT seq, MAP {
        'OBJECT': json_extract(doc, [
            'commit_stats', 'metadata', '$.metadata.files', 'scorecard', '$.scorecard.data'
        ]),
        'ARRAY': json_extract(doc, ['topics']),
        'VARCHAR': json_extract(doc, ['language', 'license'])
            || json_extract(doc, '$.topics[*]') || json_extract(doc, '$.metadata.files.*'),
        'int': json_extract(doc, [
            'subscribers_count', 'tags_count',
            '$.commit_stats.total_commits', '$.commit_stats.total_committers'
        ]),
        'number': json_extract(doc, ['$.scorecard.data.score']),
        'quotable': json_extract(doc, ['$.commit_stats.dds'])
    }
    FROM parsed WHERE source = 'enrich'
),
mistyped AS (
    SELECT seq
    FROM (
        SELECT seq, kind, json_type(field) AS type, field ->> '$' AS text
        FROM (SELECT seq, entry.key AS kind, unnest(entry.value) AS field
              FROM (SELECT seq, unnest(map_entries(fields)) AS entry FROM fields_by_kind))
    )
    WHERE type != 'NULL' AND CASE kind
        WHEN 'int' THEN type LIKE '%BIGINT' AND try_cast(text AS int) IS NOT NULL
        WHEN 'bigint' THEN type LIKE '%BIGINT' AND try_cast(text AS bigint) IS NOT NULL
        WHEN 'number' THEN type != 'VARCHAR' AND isfinite(try_cast(text AS double))
        WHEN 'quotable' THEN text = '' OR isfinite(try_cast(text AS double))
            AND regexp_full_match(text, '[0-9eE.+-]+')
        WHEN 'time' THEN try_cast(text[:19] AS timestamp) IS NOT NULL AND text[12:13] < '24'
            AND regexp_full_match(
                text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
            )
        ELSE type = kind
    END IS NOT TRUE
),
attempts AS (
    SELECT *, source = 'enrich' AND (valid OR status IS NOT DISTINCT FROM 404) AS answered
    FROM (
        SELECT *, doc IS NOT NULL AND source IN ('search', 'enrich')
            AND seq NOT IN (SELECT seq FROM mistyped) AS valid
        FROM parsed
    )
)
