-- uses: crawled
SELECT * FROM listed_catalog
