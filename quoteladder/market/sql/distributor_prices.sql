-- uses: offer_rows
SELECT *
FROM (SELECT part_no, manufacturer, quantity, distributor, quote_id, stock,
             coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                       WHERE coalesce(t.quantity, 0) <= sizes.quantity
                       ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) AS unit_price
      FROM offer_rows, unnest([1, 10, 100, 1000, 10000]::BIGINT[]) sizes(quantity)
      WHERE is_live AND quantity <= stock AND (min_quantity IS NULL OR min_quantity <= quantity))
WHERE unit_price > 0
QUALIFY row_number() OVER (PARTITION BY part_no, manufacturer, quantity, distributor
                           ORDER BY unit_price, stock DESC, quote_id) = 1
