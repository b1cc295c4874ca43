-- uses: distributor_prices
SELECT part_no, manufacturer, quantity, (row_number() OVER ranking)::INT AS place,
       distributor, quote_id, stock, unit_price,
       unit_price / first_value(unit_price) OVER ranking AS price_to_best
FROM distributor_prices
WINDOW ranking AS (PARTITION BY part_no, manufacturer, quantity
                   ORDER BY unit_price, stock DESC, quote_id)
QUALIFY place <= 3
