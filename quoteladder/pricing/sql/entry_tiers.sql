-- uses: effective_tiers
SELECT quote_id, min(quantity) AS entry_quantity, arg_min(price, quantity) AS entry_price
FROM effective_tiers
GROUP BY quote_id
