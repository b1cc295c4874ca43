-- uses: clean_rows, market_levels
SELECT quote_id, round, part_no, distributor, base_price,
       list_aggregate([t.price FOR t IN tiers], 'quantile_disc', 0.5) / nullif(base_price, 0)
           AS ratio,
       list_max([t.price FOR t IN tiers]) / nullif(base_price, 0) AS max_ratio,
       CASE WHEN ratio > 20 OR ratio < 0 OR max_ratio > 50 OR max_ratio < 0 THEN 'rejected'
            WHEN ratio < 20 THEN 'kept'
            ELSE 'undecided' END AS verdict
FROM clean_rows
LEFT JOIN (SELECT region, round + 1 AS round, part_no, manufacturer, median_part_price AS base_price
           FROM market_levels) USING (region, round, part_no, manufacturer)
