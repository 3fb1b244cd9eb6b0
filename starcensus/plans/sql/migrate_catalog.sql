-- uses: catalog
SELECT * FROM old_catalog
