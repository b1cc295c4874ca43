-- uses: described_rows
SELECT distributor, loaded_at::DATE AS load_date, count(*) AS n_rows,
       count(*) - count(DISTINCT quote_id) AS n_repeats,
       count(DISTINCT quote_id) FILTER (quote_date IS NULL) AS n_bad_date,
       count(DISTINCT quote_id) FILTER (loaded_at::DATE - quote_date >= 2) AS n_late,
       count(DISTINCT quote_id) FILTER (coalesce(len(tiers), 0) = 0) AS n_no_tiers,
       count(DISTINCT quote_id) FILTER (coalesce(stock, 0) <= 0) AS n_no_stock
FROM described_rows
GROUP BY distributor, load_date
