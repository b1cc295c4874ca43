-- uses: normalized_rows
SELECT * FROM normalized_rows
WHERE buy_url IS NOT NULL AND stock > 0 AND len(tiers) > 0 AND region IN ('Americas', 'Unspecified')
