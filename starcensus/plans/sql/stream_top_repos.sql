-- uses: ranking, last_hits
SELECT (row_number() OVER (ORDER BY stars DESC, full_name, repo_id))::int AS rank, *
FROM (
    SELECT repo_id, coalesce(hit.full_name, ranking.full_name) AS full_name,
        coalesce(hit.stars, ranking.stars) AS stars,
        IF(place <= 1000, place, NULL)::int AS previous_rank
    FROM ranking FULL JOIN last_hits hit USING (repo_id)
) QUALIFY rank <= 1000
