-- uses: described_rows
SELECT * FROM described_rows WHERE quote_date <= DATE '2024-02-14'
