SELECT * REPLACE (upper(trim(part_no, ' ')) AS part_no), requested_at::DATE AS request_date
FROM price_requests
WHERE trim(part_no, ' ') <> '' AND quantity > 0
