-- uses: monthly_clicks
SELECT part_no, manufacturer, click_count FROM monthly_clicks WHERE click_month = DATE '2024-05-01'
