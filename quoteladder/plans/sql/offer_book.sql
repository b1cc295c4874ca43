-- uses: normalized_rows, clean_rows
SELECT part_no, manufacturer, distributor, region, item_key, quote_id, quote_date, stock,
       len(tiers)::INT AS n_tiers
FROM (SELECT * FROM normalized_rows
      WHERE part_no || manufacturer || distributor IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY part_no, manufacturer, distributor, region, item_key
                                 ORDER BY quote_date DESC, quote_id DESC) = 1)
WHERE quote_id IN (SELECT quote_id FROM clean_rows)
