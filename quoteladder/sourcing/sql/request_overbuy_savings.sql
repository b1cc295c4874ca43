-- uses: valid_requests, offer_rows, request_best_offer
-- Every request raised in turn to each break of each matching offer.
WITH raised AS (
    SELECT request_id, r.quantity, quote_id, distributor, tiers, stock,
           greatest(package_multiple, 1) AS step,
           (greatest(r.quantity, min_quantity, t.quantity)::HUGEINT + step - 1) // step * step
               AS pieces
    FROM valid_requests r
    JOIN offer_rows o
      ON r.part_no = o.part_no AND (r.manufacturer IS NULL OR r.manufacturer = o.manufacturer),
         unnest(tiers) u(t)
    WHERE is_live
), priced AS (
    SELECT *, (SELECT t.price FROM unnest(tiers) WITH ORDINALITY u(t, i)
               WHERE coalesce(t.quantity, 0) <= pieces
               ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1) AS unit_price
    FROM raised
    WHERE pieces <= stock
)
SELECT request_id, quantity, pieces * unit_price AS total_cost, quote_id,
       pieces::BIGINT AS order_quantity, distributor, unit_price, usual_cost,
       usual_cost - total_cost AS saving
FROM priced
JOIN (SELECT request_id, total_cost AS usual_cost FROM request_best_offer) USING (request_id)
WHERE unit_price > 0 AND total_cost < usual_cost
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_cost, quote_id, pieces) = 1
