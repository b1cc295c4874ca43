-- uses: offer_rows
WITH turns AS (
    SELECT DISTINCT part_no, manufacturer, quantity
    FROM offer_rows,
         unnest([t.quantity FOR t IN tiers] || [1, min_quantity, stock::HUGEINT + 1]) u(quantity)
    WHERE is_live AND quantity >= 1
), offered AS (
    SELECT part_no, manufacturer, quantity,
           coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                     WHERE coalesce(t.quantity, 0) <= turns.quantity
                     ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) AS price
    FROM turns JOIN offer_rows USING (part_no, manufacturer)
    WHERE is_live AND quantity <= stock AND (min_quantity IS NULL OR min_quantity <= quantity)
), changes AS (
    SELECT part_no, manufacturer, quantity, min(price) FILTER (price > 0) AS unit_price
    FROM turns NATURAL LEFT JOIN offered
    GROUP BY part_no, manufacturer, quantity
    QUALIFY unit_price IS DISTINCT FROM
            lag(unit_price) OVER (PARTITION BY part_no, manufacturer ORDER BY quantity)
)
SELECT part_no, manufacturer, quantity::BIGINT AS from_quantity,
       (next_change - 1)::BIGINT AS to_quantity, unit_price
FROM (SELECT *, lead(quantity) OVER (PARTITION BY part_no, manufacturer ORDER BY quantity)
                AS next_change
      FROM changes)
WHERE unit_price IS NOT NULL
