-- uses: offer_rows
SELECT part_no, manufacturer, distributor, region, item_key, round, quote_id, quote_date, stock,
       entry_quantity, entry_price, is_live
FROM offer_rows
