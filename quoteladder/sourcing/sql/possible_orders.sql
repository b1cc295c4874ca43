-- uses: valid_requests, offer_rows
SELECT *, order_quantity * unit_price AS total_cost
FROM (SELECT request_id, quote_id, distributor, ordered::BIGINT AS order_quantity,
             coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                       WHERE coalesce(t.quantity, 0) <= ordered
                       ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) AS unit_price
      FROM (SELECT request_id, quote_id, distributor, stock, tiers,
                   greatest(package_multiple, 1)::HUGEINT AS step,
                   (greatest(quantity, min_quantity) + step - 1) // step * step AS ordered
            FROM valid_requests r JOIN offer_rows o
            ON o.part_no = r.part_no AND (r.manufacturer IS NULL OR o.manufacturer = r.manufacturer)
            WHERE is_live)
      WHERE ordered <= stock)
WHERE unit_price > 0
