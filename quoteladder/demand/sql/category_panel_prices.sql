-- uses: part_categories, current_prices
SELECT part_no, part_class, part_category, count(DISTINCT distributor) AS number_of_carrier,
       count(DISTINCT manufacturer) AS number_of_mfr,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT * FROM part_categories
      QUALIFY row_number() OVER (PARTITION BY part_class, part_category
                                 ORDER BY md5('42:' || part_no), part_no) <= 10)
LEFT JOIN current_prices USING (part_no)
GROUP BY part_no, part_class, part_category
