-- uses: clean_rows, entry_tiers
WITH remaining AS (
    SELECT * FROM (SELECT DISTINCT * FROM clean_rows) JOIN entry_tiers USING (quote_id)
    WHERE part_no || manufacturer || distributor IS NOT NULL
    QUALIFY quote_date = max(quote_date) OVER (
        PARTITION BY part_no, manufacturer, distributor, region, item_key
        ORDER BY loaded_at, quote_id)
)
SELECT quote_id, part_no, manufacturer, distributor, region, item_key, quote_date,
       lag(entry_price) OVER (PARTITION BY part_no, manufacturer, distributor, region, item_key
                              ORDER BY loaded_at, quote_id) AS previous_price,
       entry_price AS price, entry_price / previous_price AS price_ratio,
       if(price_ratio > 1, 'up', 'down') AS direction
FROM remaining
QUALIFY price_ratio >= 1.25 OR price_ratio <= 0.8
