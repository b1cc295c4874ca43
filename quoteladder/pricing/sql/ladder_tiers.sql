SELECT *, CASE WHEN is_effective
               THEN lead(quantity) OVER (PARTITION BY quote_id, is_effective ORDER BY quantity)
          END AS next_quantity
FROM (SELECT quote_id, i::INT AS tier_no, t.quantity, t.price,
             coalesce(t.quantity > 0 AND t.price > 0 AND isfinite(t.price)
                      AND i = max(i) OVER (PARTITION BY quote_id, t.quantity), false) AS is_effective
      FROM (SELECT DISTINCT quote_id, tiers FROM raw_quotes), unnest(tiers) WITH ORDINALITY u(t, i))
