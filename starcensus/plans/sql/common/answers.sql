-- uses: attempts
answers AS (
    SELECT seq, request_key AS full_name, status, fetched_at AS eco_synced_at,
        nullif(doc ->> 'language', '') AS eco_language,
        nullif(doc ->> 'license', '') AS eco_license,
        [coalesce(topic, '') FOR topic IN (doc -> 'topics')::varchar[]] AS eco_topics,
        IF(valid, coalesce((doc ->> 'subscribers_count')::int, 0), NULL) AS eco_subscribers,
        IF(has_stats, coalesce((doc ->> '$.commit_stats.total_commits')::int, 0), NULL)
            AS eco_total_commits,
        IF(has_stats, coalesce((doc ->> '$.commit_stats.total_committers')::int, 0), NULL)
            AS eco_total_committers,
        IF(has_stats, coalesce(nullif(doc ->> '$.commit_stats.dds', '')::double, 0), NULL) AS eco_dds,
        IF(valid, coalesce((doc ->> 'tags_count')::int, 0), NULL) AS eco_tags_count,
        nullif(list_sort([
            file.key FOR file IN map_entries((doc -> '$.metadata.files')::map(varchar, varchar))
            IF file.value != ''
        ]), []) AS eco_files,
        IF(json_type(doc, '$.scorecard.data') = 'OBJECT',
           coalesce((doc ->> '$.scorecard.data.score')::double, 0), NULL) AS eco_scorecard_score
    FROM (SELECT *, json_type(doc, '$.commit_stats') = 'OBJECT' AS has_stats FROM attempts)
    WHERE answered
),
last_answers AS (
    SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY seq DESC) = 1
)
