-- uses: current_prices, price_range, top_click_parts, carrier_counts
SELECT part_no, manufacturer, region, distributor, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, quantity, click_count, round, min_quantity, package_multiple,
       stock, max_call_price, price, number_of_carrier, number_of_mfr,
       min_price, max_price, q1_price, q3_price, median_price, mean_price, std_price
FROM current_prices
NATURAL JOIN top_click_parts
NATURAL JOIN carrier_counts
NATURAL LEFT JOIN (SELECT * FROM price_range NATURAL JOIN top_click_parts)
