-- uses: offer_rows, effective_tiers
SELECT quote_id, quantity, part_no, manufacturer, distributor, price,
       price / lag(price) OVER ladder AS step_ratio, price / entry_price AS entry_ratio,
       CASE WHEN price < lag(price) OVER ladder
            THEN greatest(lag(quantity) OVER ladder, quantity * step_ratio)
       END AS break_even_quantity,
       quantity <= stock AS in_stock
FROM offer_rows JOIN effective_tiers USING (quote_id)
WHERE is_live
WINDOW ladder AS (PARTITION BY quote_id ORDER BY quantity)
QUALIFY row_number() OVER ladder > 1
