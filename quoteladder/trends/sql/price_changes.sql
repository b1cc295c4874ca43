-- uses: offer_rows, effective_tiers
SELECT *, price / previous_price AS price_ratio
FROM (SELECT part_no, manufacturer, distributor, region, item_key, round, quantity, previous_round,
             coalesce((SELECT coalesce(t.price, 0) FROM unnest(earlier) WITH ORDINALITY u(t, i)
                       WHERE coalesce(t.quantity, 0) <= tier.quantity
                       ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) AS previous_price,
             price
      FROM (SELECT *, lag(round) OVER offer AS previous_round, lag(tiers) OVER offer AS earlier
            FROM offer_rows
            WINDOW offer AS (PARTITION BY part_no, manufacturer, distributor, region, item_key
                             ORDER BY round))
      JOIN effective_tiers tier USING (quote_id))
WHERE previous_price > 0 AND price <> previous_price
