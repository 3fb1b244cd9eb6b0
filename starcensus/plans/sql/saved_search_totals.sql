-- uses: matches
SELECT search_id, count(repo_id) AS total, coalesce(sum(stars), 0)::bigint AS stars
FROM saved_searches LEFT JOIN matches USING (search_id) GROUP BY search_id
