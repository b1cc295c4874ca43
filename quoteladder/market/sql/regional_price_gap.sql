-- uses: worldwide_calls
WITH levels AS (
    SELECT round, part_no, manufacturer, region, median_part_price AS price,
           count(median_call_price) AS n
    FROM worldwide_calls
    WHERE median_part_price > 0 AND isfinite(median_part_price)
    GROUP BY ALL
)
SELECT round, part_no, manufacturer, here.region, here.price AS region_price,
       there.price AS americas_price, here.n AS n_calls, there.n AS n_americas_calls,
       here.price / there.price AS price_ratio
FROM levels here JOIN levels there USING (round, part_no, manufacturer)
WHERE here.region <> 'Americas' AND there.region = 'Americas'
