-- uses: current_prices
SELECT part_no, manufacturer, count(*) AS n_points,
       min(quantity) AS low_quantity, max(quantity) AS high_quantity,
       exp(regr_intercept(ln(price), ln(quantity))) AS unit_price,
       pow(10, regr_slope(ln(price), ln(quantity))) AS tenfold_factor
FROM (SELECT DISTINCT part_no, manufacturer, distributor, quantity, price FROM current_prices)
GROUP BY part_no, manufacturer
HAVING count(DISTINCT quantity) >= 2
