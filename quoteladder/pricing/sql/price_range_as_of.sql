-- uses: rows_up_to_run_date as normalized_rows, price_range
SELECT * FROM price_range
