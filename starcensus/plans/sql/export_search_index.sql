-- uses: ranking
SELECT * EXCLUDE (place, repo_id) FROM ranking
