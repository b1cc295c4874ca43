-- uses: price_history
SELECT region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, quantity,
       min(price) AS min_price, max(price) AS max_price,
       quantile_disc(price, 0.25) AS q1_price, quantile_disc(price, 0.75) AS q3_price,
       quantile_disc(price, 0.5) AS median_price,
       avg(price) AS mean_price, stddev_samp(price) AS std_price
FROM price_history
GROUP BY ALL
