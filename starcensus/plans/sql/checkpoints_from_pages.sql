-- uses: visits
SELECT * EXCLUDE (last_seq, first_fetched_at, last_fetched_at, incomplete) FROM visits
