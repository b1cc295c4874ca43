-- uses: offer_rows
WITH holdings AS (
    SELECT part_no, distributor, max(stock) AS holding,
           max(stock) / sum(max(stock)) OVER (PARTITION BY part_no) AS share
    FROM offer_rows
    WHERE is_live
    GROUP BY part_no, distributor
)
SELECT part_no, count(*) AS number_of_carrier,
       (SELECT count(DISTINCT manufacturer) FROM offer_rows o
        WHERE is_live AND o.part_no = holdings.part_no) AS number_of_mfr,
       sum(holding)::BIGINT AS total_stock,
       first(distributor ORDER BY holding DESC, distributor) AS top_distributor,
       max(share) AS top_share, sum(share * share) AS concentration,
       coalesce(sum(holding) FILTER (sales_channel = 'authorized'), 0)::BIGINT AS authorized_stock
FROM holdings LEFT JOIN distributors USING (distributor)
GROUP BY part_no
