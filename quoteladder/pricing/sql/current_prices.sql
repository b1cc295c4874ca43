-- uses: history_rows
SELECT DISTINCT
       region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, round, min_quantity, package_multiple, stock,
       max_call_price, price, quantity
FROM (SELECT history_rows.*, t.quantity, t.price FROM history_rows, unnest(tiers) u(t)
      UNION ALL
      SELECT *, stock,
             coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                       WHERE coalesce(t.quantity, 0) <= stock
                       ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1)
      FROM history_rows)
WHERE is_current AND price > 0 AND quantity > 0 AND quantity <= stock
  AND (min_quantity IS NULL OR min_quantity <= quantity)
