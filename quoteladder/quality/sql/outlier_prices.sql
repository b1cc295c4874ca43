-- uses: clean_tiers, outlier_bounds
SELECT DISTINCT t.*, if(price > outlier_up_price, 'high', 'low') AS side,
       if(price > outlier_up_price, outlier_up_price, outlier_lb_price) AS bound, median_price
FROM clean_tiers t
JOIN outlier_bounds b ON t.part_no IS NOT DISTINCT FROM b.part_no
                     AND t.manufacturer IS NOT DISTINCT FROM b.manufacturer
                     AND t.quantity IS NOT DISTINCT FROM b.quantity
WHERE price NOT BETWEEN outlier_lb_price AND outlier_up_price
