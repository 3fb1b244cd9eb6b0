last_hits AS (
    SELECT id AS repo_id, full_name, coalesce(owner.login, '') AS owner, coalesce(name, '') AS name,
        coalesce(description, '') AS description, coalesce(stargazers_count, 0) AS stars,
        coalesce(forks_count, 0) AS forks, coalesce(open_issues_count, 0) AS open_issues,
        coalesce(watchers_count, 0) AS watchers, nullif(language, '') AS language,
        [coalesce(topic, '') FOR topic IN topics] AS topics, nullif(license.spdx_id, '') AS license,
        nullif(homepage, '') AS homepage, coalesce(size, 0) AS size_kb,
        coalesce(default_branch, '') AS default_branch, coalesce(archived, false) AS archived,
        coalesce(fork, false) AS is_fork, coalesce(html_url, '') AS html_url,
        nullif(created_at, timestamp '0001-01-01') AS created_at,
        nullif(pushed_at, timestamp '0001-01-01') AS pushed_at,
        nullif(updated_at, timestamp '0001-01-01') AS updated_at,
        fetched_at AS source_synced_at
    FROM search_hits
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY hit_id DESC) = 1
)
