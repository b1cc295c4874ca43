-- uses: normalized_rows
SELECT part_no, manufacturer, distributor, region, item_key, round,
       last(stock ORDER BY quote_date, quote_id) AS stock
FROM normalized_rows
WHERE part_no || manufacturer || distributor IS NOT NULL AND stock >= 0
GROUP BY part_no, manufacturer, distributor, region, item_key, round
