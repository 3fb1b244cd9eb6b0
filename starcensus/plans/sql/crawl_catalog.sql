-- uses: crawled
SELECT * FROM crawled
