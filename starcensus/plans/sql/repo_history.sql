WITH seen AS (
    SELECT DISTINCT hit_id, id AS repo_id, fetched_at, struct_pack(
        full_name, language := nullif(language, ''), license := nullif(license.spdx_id, ''),
        archived := coalesce(archived, false)
    ) AS state
    FROM search_hits
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY repo_id ORDER BY fetched_at, hit_id) AS version
    FROM (SELECT *, state IS DISTINCT FROM
              lag(state) OVER (PARTITION BY repo_id ORDER BY fetched_at, hit_id) AS changed
          FROM seen)
)
SELECT repo_id, version::int AS version, unnest(state), min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY repo_id ORDER BY version) AS valid_to, count(*) AS hits
FROM numbered GROUP BY repo_id, version, state
