-- uses: offer_rows, part_categories
SELECT CASE grouping(part_class, part_category) WHEN 0 THEN 'category' WHEN 1 THEN 'class'
            ELSE 'all' END AS grain,
       part_class, part_category, count(*) AS n_offers, count(DISTINCT part_no) AS n_parts,
       count(DISTINCT distributor) AS n_distributors, quantile_disc(entry_price, 0.25) AS q1_price,
       quantile_disc(entry_price, 0.5) AS median_price, quantile_disc(entry_price, 0.75) AS q3_price
FROM (SELECT part_no, distributor, entry_price, coalesce(part_class, 'Unspecified') AS part_class,
             coalesce(part_category, 'Unspecified') AS part_category
      FROM offer_rows LEFT JOIN part_categories USING (part_no)
      WHERE is_live AND entry_price IS NOT NULL)
GROUP BY ROLLUP (part_class, part_category)
HAVING count(*) > 0
