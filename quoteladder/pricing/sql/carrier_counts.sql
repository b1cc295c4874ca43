-- uses: current_prices
SELECT part_no, count(DISTINCT distributor) AS number_of_carrier,
       count(DISTINCT manufacturer) AS number_of_mfr
FROM current_prices
GROUP BY part_no
