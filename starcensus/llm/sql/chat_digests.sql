WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), chats AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS listing,
        string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listing) AS turns_sha256,
    length(learned) AS loss_chars, sha256(learned) AS loss_sha256
FROM chats
