-- uses: clean_rows
SELECT max(round) FROM clean_rows
