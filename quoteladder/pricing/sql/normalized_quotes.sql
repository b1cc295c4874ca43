-- uses: normalized_rows
SELECT quote_id, quote_date, round, quoted_part_no,
       region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, min_quantity, package_multiple, stock
FROM normalized_rows
