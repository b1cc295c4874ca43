-- uses: current_prices, price_range
SELECT DISTINCT
       region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, quantity, price,
       CASE WHEN min_price IS NULL THEN 'no_range'
            WHEN price < q1_price THEN 'low'
            WHEN price > q3_price THEN 'high'
            WHEN min_price = max_price THEN 'steady'
            ELSE 'usual' END AS verdict,
       median_price, price / median_price AS price_to_median
FROM current_prices NATURAL LEFT JOIN price_range
