-- uses: current_prices
SELECT 'parquet' AS file_format, * FROM current_prices
UNION ALL
SELECT 'csv', * FROM current_prices
