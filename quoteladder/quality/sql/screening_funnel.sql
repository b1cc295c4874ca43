-- uses: described_rows, call_rows, rejected_calls, reasonable_rows
SELECT distributor, outcome, count(*) AS n_rows, count(DISTINCT quote_id) AS n_quotes,
       count(*) / sum(count(*)) OVER (PARTITION BY distributor) AS share,
       coalesce(distributor IN (SELECT distributor FROM distributors), false) AS in_directory
FROM (SELECT distributor, quote_id,
             CASE WHEN quote_date IS NULL THEN 'bad_date'
                  WHEN year(quote_date) <> 2024 THEN 'other_year'
                  WHEN buy_url IS NULL THEN 'no_url'
                  WHEN stock IS NULL OR stock <= 0 THEN 'no_stock'
                  WHEN tiers IS NULL OR len(tiers) = 0 THEN 'no_tiers'
                  WHEN region IN ('Europe', 'Asia') THEN 'excluded_region'
                  WHEN part_no || manufacturer || distributor IS NULL THEN 'missing_key'
                  WHEN first_quote_id IN (SELECT first_quote_id FROM rejected_calls) THEN 'outlier'
                  WHEN quote_id IN (SELECT quote_id FROM reasonable_rows) THEN 'kept'
                  ELSE 'undecided' END AS outcome
      FROM described_rows
      LEFT JOIN call_rows USING (region, round, part_no, manufacturer, distributor, tiers))
GROUP BY distributor, outcome
