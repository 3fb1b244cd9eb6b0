-- uses: answers
SELECT * EXCLUDE (eco_synced_at)
FROM (SELECT seq, request_key AS full_name, valid FROM attempts WHERE source = 'enrich' AND status = 200)
LEFT JOIN (SELECT seq, COLUMNS('^eco_') FROM answers) USING (seq)
