-- uses: described_rows
SELECT * FROM described_rows WHERE year(quote_date) = 2024
