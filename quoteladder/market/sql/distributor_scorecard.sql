-- uses: distributor_prices, market_price_band
SELECT distributor, quantity, coalesce(max(sales_channel), 'Unspecified') AS sales_channel,
       count(*) AS n_markets, count(*) FILTER (unit_price = min_price) AS n_cheapest,
       count(*) FILTER (unit_price > median_price) AS n_above_median,
       geomean(unit_price / median_price) AS price_index
FROM distributor_prices
NATURAL JOIN market_price_band
LEFT JOIN distributors USING (distributor)
WHERE n_distributors >= 2
GROUP BY distributor, quantity
