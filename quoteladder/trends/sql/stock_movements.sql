-- uses: stock_levels
SELECT part_no, manufacturer, round, count(*) AS n_offers, count(*) FILTER (stock = 0) AS n_empty,
       sum(stock)::BIGINT AS total_stock,
       coalesce(sum(earlier - stock) FILTER (stock < earlier), 0)::BIGINT AS units_out,
       coalesce(sum(stock - earlier) FILTER (stock > earlier), 0)::BIGINT AS units_in
FROM (SELECT *, lag(stock) OVER (PARTITION BY part_no, manufacturer, distributor, region, item_key
                                 ORDER BY round) AS earlier
      FROM stock_levels)
GROUP BY part_no, manufacturer, round
