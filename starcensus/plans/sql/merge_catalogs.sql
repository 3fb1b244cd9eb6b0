-- uses: catalog
WITH core AS (
    SELECT COLUMNS(lambda c: c NOT LIKE 'eco%') FROM migrated
    QUALIFY row_number() OVER (
        PARTITION BY repo_id ORDER BY source_synced_at DESC NULLS LAST, is_current DESC
    ) = 1
), eco AS (
    SELECT repo_id, is_current, COLUMNS('^eco_') FROM migrated
    QUALIFY row_number() OVER (
        PARTITION BY repo_id ORDER BY eco_synced_at DESC NULLS LAST, is_current DESC
    ) = 1
)
SELECT core.* EXCLUDE (is_current), eco.* EXCLUDE (repo_id, is_current),
    IF(core.is_current, 'repos', 'repos_legacy') AS core_from,
    IF(eco.is_current, 'repos', 'repos_legacy') AS eco_from
FROM core JOIN eco ON core.repo_id = eco.repo_id
