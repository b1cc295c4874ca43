-- uses: history_rows, candidate_quantities
SELECT first_quote_id, quantity, round,
       region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, min_quantity, package_multiple, stock,
       coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                 WHERE coalesce(t.quantity, 0) <= wanted.quantity
                 ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) AS price
FROM (SELECT min(quote_id) AS first_quote_id, round, tiers,
             region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
             distributor_item_no, item_key, min_quantity, package_multiple, stock
      FROM history_rows
      GROUP BY ALL)
NATURAL JOIN candidate_quantities wanted
WHERE price > 0 AND quantity <= stock AND (min_quantity IS NULL OR min_quantity <= quantity)
