-- uses: items
SELECT * FROM last_items
