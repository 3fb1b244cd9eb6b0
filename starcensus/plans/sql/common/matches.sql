-- uses: ranking
filters AS (
    SELECT search_id, coalesce(lang, '') AS lang, coalesce(topics, []) AS required,
        lower(regexp_replace(coalesce(q, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS q
    FROM saved_searches
),
candidates AS NOT MATERIALIZED (
    SELECT search_id, place, repo_id, full_name, stars,
        contains(lower(full_name), q) OR contains(lower(description), q) AS in_text,
        list_bool_or([contains(lower(topic), q) FOR topic IN topics]) AS in_folded_topic,
        list_bool_or([contains(topic, q) FOR topic IN topics]) AS in_stored_topic
    FROM ranking JOIN filters ON lang IN ('', language) AND list_has_all(topics, required)
),
matches AS (SELECT * FROM candidates WHERE in_text OR in_folded_topic)
