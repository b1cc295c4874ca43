-- uses: history_rows
SELECT quote_id, round,
       region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, min_quantity, package_multiple, stock, is_current
FROM history_rows
