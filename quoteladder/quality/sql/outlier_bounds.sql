-- uses: clean_tiers
SELECT * EXCLUDE (n),
       q3_price - q1_price AS iqr_price,
       if(n = 1, '-inf'::DOUBLE, mean_price - 5 * stddev_price) AS std_outlier_lb_price,
       if(n = 1, 'inf'::DOUBLE, mean_price + 5 * stddev_price) AS std_outlier_up_price,
       if(n = 1, '-inf'::DOUBLE, median_price - 5 * iqr_price) AS iqr_outlier_lb_price,
       if(n = 1, 'inf'::DOUBLE, median_price + 5 * iqr_price) AS iqr_outlier_up_price,
       least(iqr_outlier_lb_price, 0.1 * median_price) AS outlier_lb_price,
       greatest(iqr_outlier_up_price, 10 * median_price) AS outlier_up_price
FROM (SELECT part_no, manufacturer, quantity, count(price) AS n,
             quantile_disc(price, 0.5) AS median_price, quantile_disc(price, 0.25) AS q1_price,
             quantile_disc(price, 0.75) AS q3_price,
             avg(price) AS mean_price, stddev_samp(price) AS stddev_price
      FROM clean_tiers
      GROUP BY part_no, manufacturer, quantity)
