-- uses: click_totals, current_prices, reasonable_rows, normalized_rows
SELECT part_no, manufacturer, click_count,
       CASE WHEN part_no IS NULL OR manufacturer IS NULL THEN 'missing_key'
            WHEN EXISTS (FROM current_prices p
                         WHERE p.part_no = tidy AND p.manufacturer = c.manufacturer) THEN 'spelling'
            WHEN tidy IN (SELECT part_no FROM current_prices) THEN 'other_manufacturer'
            WHEN tidy IN (SELECT part_no FROM reasonable_rows) THEN 'not_current'
            WHEN tidy IN (SELECT part_no FROM normalized_rows) THEN 'screened_out'
            ELSE 'not_quoted' END AS reason
FROM (SELECT *, upper(trim(part_no, ' ')) AS tidy FROM click_totals) c
ANTI JOIN current_prices USING (part_no, manufacturer)
