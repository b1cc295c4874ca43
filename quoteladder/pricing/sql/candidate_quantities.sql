-- uses: history_rows
SELECT region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, t.quantity
FROM history_rows, unnest(tiers) u(t)
WHERE t.quantity IS NOT NULL
UNION
SELECT region, distributor, manufacturer, part_no, package_type, custom_date_code, date_code,
       distributor_item_no, item_key, stock
FROM history_rows
WHERE is_current
