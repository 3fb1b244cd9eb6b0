-- uses: retries
SELECT * FROM run_retries
