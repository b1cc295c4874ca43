-- uses: normalized_rows
WITH readings AS (
    SELECT part_no, manufacturer, distributor, region, item_key, quote_date,
           arg_max(stock, quote_id) AS stock
    FROM normalized_rows
    WHERE part_no || manufacturer || distributor IS NOT NULL AND stock IS NOT NULL
    GROUP BY part_no, manufacturer, distributor, region, item_key, quote_date
)
SELECT part_no, manufacturer, distributor, region, item_key,
       min(quote_date) AS first_date, max(quote_date) AS last_date, count(*) AS n_readings,
       restock_date, restock_level, (restock_date - min(quote_date))::INT AS days_out
FROM (SELECT *, min(quote_date) FILTER (stock > 0) OVER later AS restock_date,
             arg_min(stock, quote_date) FILTER (stock > 0) OVER later AS restock_level
      FROM readings
      WINDOW later AS (PARTITION BY part_no, manufacturer, distributor, region, item_key
                       ORDER BY quote_date DESC))
WHERE stock <= 0
GROUP BY part_no, manufacturer, distributor, region, item_key, restock_date, restock_level
