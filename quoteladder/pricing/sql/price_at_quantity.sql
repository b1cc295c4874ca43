SELECT quote_id,
       max(price) FILTER (place = 1) AS price_at_1,
       max(price) FILTER (place = 2) AS price_at_10,
       max(price) FILTER (place = 3) AS price_at_100,
       max(price) FILTER (place = 4) AS price_at_1000,
       max(price) FILTER (place = 5) AS price_at_stock
FROM (SELECT copy_no, quote_id, place, CASE WHEN tiers IS NOT NULL AND wanted IS NOT NULL THEN
             coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                       WHERE coalesce(t.quantity, 0) <= wanted
                       ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) END AS price
      FROM (SELECT row_number() OVER () AS copy_no, * FROM raw_quotes),
           unnest([1, 10, 100, 1000, stock]) WITH ORDINALITY sizes(wanted, place))
GROUP BY copy_no, quote_id
