-- uses: valid_requests, reasonable_rows
WITH last_scrape AS (
    SELECT request_id, quantity, quote_date, distributor, stock, min_quantity, tiers
    FROM valid_requests r JOIN reasonable_rows o
    ON o.part_no = r.part_no AND (r.manufacturer IS NULL OR o.manufacturer = r.manufacturer)
    WHERE quote_date <= request_date
    QUALIFY quote_date = max(quote_date) OVER (PARTITION BY request_id)
), priced AS (
    SELECT *, price > 0 AND quantity <= stock AND (min_quantity IS NULL OR min_quantity <= quantity)
              AS sells
    FROM (SELECT *,
                 coalesce((SELECT coalesce(t.price, 0) FROM unnest(tiers) WITH ORDINALITY u(t, i)
                           WHERE coalesce(t.quantity, 0) <= last_scrape.quantity
                           ORDER BY coalesce(t.quantity, 0) DESC, i DESC LIMIT 1), -1) AS price
          FROM last_scrape)
)
SELECT request_id, max(quote_date) AS as_of_date, (request_date - max(quote_date))::INT AS age_days,
       count(DISTINCT distributor) FILTER (sells) AS n_distributors,
       min(price) FILTER (sells) AS min_price, max(price) FILTER (sells) AS max_price
FROM valid_requests LEFT JOIN priced USING (request_id)
GROUP BY request_id, request_date
