-- uses: call_rows
SELECT * EXCLUDE (tiers) FROM call_rows
