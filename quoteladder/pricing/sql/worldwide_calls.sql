-- uses: normalized_rows
-- The distinct ladders of the usable quotes of all regions, compared with their market.
SELECT *, median_call_price / nullif(median_part_price, 0) AS ratio,
       max_call_price / nullif(median_part_price, 0) AS max_ratio
FROM (SELECT *, CASE WHEN part_no IS NOT NULL AND manufacturer IS NOT NULL
                     THEN quantile_disc(median_call_price, 0.5)
                          OVER (PARTITION BY region, round, part_no, manufacturer)
                END AS median_part_price
      FROM (SELECT min(quote_id) AS first_quote_id,
                   region, round, part_no, manufacturer, distributor, tiers,
                   quantile_disc(t.price, 0.5) AS median_call_price, max(t.price) AS max_call_price
            FROM normalized_rows, unnest(tiers) u(t)
            WHERE buy_url IS NOT NULL AND stock > 0
            GROUP BY region, round, part_no, manufacturer, distributor, tiers))
