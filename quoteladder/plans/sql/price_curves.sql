-- uses: top_click_sheet
SELECT part_no, manufacturer, distributor, quantity,
       (row_number() OVER (PARTITION BY part_no, manufacturer, distributor ORDER BY quantity))::INT
           AS point_no,
       min(price) AS price, min(min_price) AS band_low, max(max_price) AS band_high,
       count(DISTINCT item_key) AS n_items
FROM top_click_sheet
GROUP BY part_no, manufacturer, distributor, quantity
