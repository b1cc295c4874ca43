-- uses: offer_rounds, part_categories
WITH demand AS (
    SELECT upper(trim(part_no, ' ')) AS part_no,
           month(clicked_at) * 2 - (day(clicked_at) < 15)::INT AS round, sum(n_clicks) AS clicks
    FROM (SELECT DISTINCT * FROM click_log)
    WHERE year(clicked_at) = 2024 AND n_clicks > 0
    GROUP BY 1, 2
), demand_moves AS (
    SELECT part_no, b.round, ln(b.clicks / a.clicks) AS x
    FROM demand a JOIN demand b USING (part_no)
    WHERE b.round = a.round + 1
), price_moves AS (
    SELECT part_no, b.round, avg(ln(b.entry_price / a.entry_price)) AS y
    FROM offer_rounds a
    JOIN offer_rounds b USING (part_no, manufacturer, distributor, region, item_key, entry_quantity)
    WHERE b.round = a.round + 1
      AND b.entry_price / a.entry_price > 0.05 AND b.entry_price / a.entry_price < 20
    GROUP BY 1, 2
)
SELECT coalesce(part_class, 'Unspecified') AS part_class,
       coalesce(part_category, 'Unspecified') AS part_category,
       (p.round - d.round)::INT AS lag_rounds, count(*) AS n_pairs,
       CASE WHEN min(x) < max(x) THEN pow(2, regr_slope(y, x)) END AS doubling_factor,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM demand_moves d JOIN price_moves p USING (part_no) LEFT JOIN part_categories USING (part_no)
WHERE p.round - d.round BETWEEN 0 AND 3
GROUP BY 1, 2, 3
