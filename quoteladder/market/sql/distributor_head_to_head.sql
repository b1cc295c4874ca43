-- uses: distributor_prices
SELECT a.distributor AS distributor_a, b.distributor AS distributor_b, count(*) AS n_contests,
       count(DISTINCT (part_no, manufacturer)) AS n_parts,
       count(*) FILTER (a.unit_price < b.unit_price) AS a_cheaper,
       count(*) FILTER (a.unit_price > b.unit_price) AS b_cheaper,
       count(*) FILTER (a.unit_price = b.unit_price) AS n_equal,
       geomean(a.unit_price / b.unit_price) AS price_ratio
FROM distributor_prices a JOIN distributor_prices b USING (part_no, manufacturer, quantity)
WHERE a.distributor < b.distributor
GROUP BY a.distributor, b.distributor
