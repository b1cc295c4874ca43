-- uses: clean_quotes
SELECT DISTINCT * FROM clean_quotes
