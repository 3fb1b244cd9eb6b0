-- uses: ranking
SELECT place::int AS rank, * EXCLUDE (place, repo_id) FROM ranking WHERE place <= 1000
