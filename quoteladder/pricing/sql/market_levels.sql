-- uses: call_rows
SELECT region, round, part_no, manufacturer, max(median_part_price) AS median_part_price,
       count(median_call_price) AS n_calls
FROM call_rows
WHERE part_no IS NOT NULL AND manufacturer IS NOT NULL
GROUP BY region, round, part_no, manufacturer
