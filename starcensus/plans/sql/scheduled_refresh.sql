-- uses: catalog, items, answers
WITH listed AS (
    SELECT coalesce(item.full_name, old.full_name) AS full_name,
        coalesce(item.stars, old.stars) AS stars, eco_synced_at IS NOT NULL AS stamped
    FROM old_catalog old FULL JOIN last_items item USING (repo_id)
), due AS (
    SELECT * FROM last_answers WHERE full_name IN (SELECT full_name FROM listed WHERE NOT stamped)
)
SELECT count(*) AS total_repos, count(*) FILTER (stamped OR seq IS NOT NULL) AS enriched,
    coalesce(min(stars), 0) AS min_stars, coalesce(max(stars), 0) AS max_stars,
    count(eco_subscribers) AS enriched_stats, count(eco_scorecard_score) AS scorecard_count,
    coalesce(sum(stars), 0)::bigint AS index_stars
FROM listed LEFT JOIN due USING (full_name)
