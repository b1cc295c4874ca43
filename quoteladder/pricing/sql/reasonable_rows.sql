-- uses: clean_rows, call_rows
SELECT clean_rows.*, max_call_price
FROM clean_rows JOIN call_rows USING (region, round, part_no, manufacturer, distributor, tiers)
WHERE ratio >= 0 AND ratio < 20 AND max_ratio >= 0 AND max_ratio <= 50
