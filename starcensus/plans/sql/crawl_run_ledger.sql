-- uses: crawled, retries
WITH reached AS (
    SELECT offered.repo_id, seq
    FROM (SELECT DISTINCT repo_id, seq, full_name FROM namings JOIN answers USING (full_name)) offered
    ASOF JOIN namings ON offered.repo_id = namings.repo_id AND offered.seq > namings.since
    WHERE offered.full_name = namings.full_name
), additions AS (
    SELECT min(seq) AS seq FROM items ANTI JOIN repos USING (repo_id) WHERE NOT probe GROUP BY repo_id
), stamps AS (
    SELECT min(seq) AS seq FROM reached
    WHERE repo_id NOT IN (SELECT repo_id FROM repos WHERE eco_synced_at IS NOT NULL) GROUP BY repo_id
), runs AS (
    SELECT run_id, min(seq) AS first_seq, max(seq) AS last_seq,
        sum((SELECT count(*) FROM additions a WHERE a.seq = log.seq))::bigint AS inserted,
        sum((SELECT count(*) FROM stamps s WHERE s.seq = log.seq))::bigint AS newly_stamped,
        count(*) FILTER (seq IN (SELECT seq FROM answers EXCEPT SELECT seq FROM reached)) AS lost_answers
    FROM (SELECT DISTINCT run_id, seq FROM fetch_log) log GROUP BY run_id
)
SELECT run_id,
    (SELECT count(*) FROM repos WHERE eco_synced_at IS NULL)
        + (SELECT count(*) FROM additions WHERE seq < first_seq)
        - (SELECT count(*) FROM stamps WHERE seq < first_seq) AS pending_before,
    (SELECT count(*) FROM repos) + (SELECT count(*) FROM additions WHERE seq <= last_seq) AS total_repos,
    (SELECT count(eco_synced_at) FROM repos) + (SELECT count(*) FROM stamps WHERE seq <= last_seq)
        AS enriched,
    (SELECT count(*) FROM repos WHERE eco_synced_at IS NULL)
        + (SELECT count(*) FROM additions WHERE seq <= last_seq)
        - (SELECT count(*) FROM stamps WHERE seq <= last_seq) AS pending_after,
    inserted, newly_stamped, lost_answers, coalesce(server_errors, 0) AS server_errors,
    coalesce(rate_limit_hits, 0) AS rate_limit_hits, coalesce(retries, 0) AS retries,
    coalesce(retry_wait_s, 0) AS retry_wait_s
FROM runs LEFT JOIN run_retries USING (run_id)
