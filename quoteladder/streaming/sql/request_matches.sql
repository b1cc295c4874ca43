-- uses: valid_requests, clean_rows
SELECT request_id, quote_id, quote_date, distributor, stock,
       (quote_date - request_date)::INT AS wait_days
FROM valid_requests r JOIN clean_rows o
ON o.part_no = r.part_no AND (r.manufacturer IS NULL OR o.manufacturer = r.manufacturer)
WHERE stock >= quantity AND wait_days BETWEEN 1 AND 14
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY quote_date, quote_id) = 1
