-- uses: described_rows
SELECT coalesce(strftime(quote_date, '%Y/%m'), 'quarantine') AS folder,
       count(*) AS n_rows, count(DISTINCT quote_id) AS n_quotes,
       count(*) - count(tiers) AS n_null_ladders,
       coalesce(sum(len(tiers)), 0)::BIGINT AS n_tiers,
       coalesce(max(year(quote_date)) = 2024, false) AS in_year
FROM described_rows
GROUP BY folder
