-- uses: valid_requests, offer_rows
WITH lots AS (
    SELECT *,
           coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                     WHERE coalesce(t.quantity, 0) <= stock
                     ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) AS lot_price
    FROM offer_rows
    WHERE is_live AND (min_quantity IS NULL OR min_quantity <= stock)
), sources AS (
    SELECT request_id, quantity, quote_id, distributor, lot_price, stock
    FROM valid_requests r JOIN lots o
    ON o.part_no = r.part_no AND (r.manufacturer IS NULL OR o.manufacturer = r.manufacturer)
    WHERE lot_price > 0
    QUALIFY row_number() OVER (PARTITION BY request_id, distributor
                               ORDER BY stock DESC, quote_id) = 1
)
SELECT request_id, (row_number() OVER queue)::INT AS fill_no, quote_id, distributor, lot_price,
       greatest(least(stock, quantity - sum(stock) OVER queue + stock), 0)::BIGINT AS taken,
       greatest(quantity - sum(stock) OVER queue, 0)::BIGINT AS still_needed
FROM sources
WINDOW queue AS (PARTITION BY request_id ORDER BY lot_price, quote_id)
QUALIFY taken > 0 AND quantity > max(stock) OVER (PARTITION BY request_id)
