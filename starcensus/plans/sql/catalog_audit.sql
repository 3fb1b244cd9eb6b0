-- uses: catalog
SELECT * FROM (
    SELECT repo_id, unnest([
        IF(is_fork, 'fork', NULL),
        IF(stars >= 10, NULL, 'low_stars'),
        IF(created_at BETWEEN '2007-01-01' AND coalesce(source_synced_at, created_at),
           NULL, 'bad_created'),
        IF(full_name = owner || '/' || name, NULL, 'name_mismatch'),
        IF(topics != 'null' AND lists[1] IS NULL, 'bad_topics', NULL),
        IF(eco_files != 'null' AND lists[3] IS NULL, 'bad_files', NULL),
        IF(list_unique(lists[1]) < len(lists[1]), 'repeated_topic', NULL),
        IF(eco_dds < 0 OR eco_dds > 1 OR isnan(eco_dds), 'dds_range', NULL),
        IF(eco_scorecard_score < 0 OR eco_scorecard_score > 10 OR isnan(eco_scorecard_score),
           'score_range', NULL),
        IF(eco_synced_at IS NOT NULL AND eco_files IS NULL, 'health_missing', NULL)
    ]) AS rule, full_name
    FROM stored_rows WHERE is_current
) WHERE rule IS NOT NULL
