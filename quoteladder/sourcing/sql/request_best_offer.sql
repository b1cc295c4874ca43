-- uses: valid_requests, possible_orders
SELECT request_id, list_id,
       CASE WHEN quote_id IS NOT NULL THEN 'priced'
            WHEN request_id IN (SELECT request_id FROM valid_requests) THEN 'no_offer'
            ELSE 'invalid' END AS status,
       quote_id, distributor, order_quantity, unit_price, total_cost
FROM price_requests LEFT JOIN possible_orders USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_cost, quote_id) = 1
