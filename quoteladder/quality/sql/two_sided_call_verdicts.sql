-- uses: call_benchmark
SELECT first_quote_id, part_no, distributor, ratio, max_ratio,
       CASE WHEN ratio > 20 OR ratio < 0 OR max_ratio > 50 OR max_ratio < 0 THEN 'rejected'
            WHEN ratio < 20 THEN 'kept'
            ELSE 'undecided' END AS default_verdict,
       CASE WHEN ratio > 20 OR ratio < 0.05 OR max_ratio > 50 OR max_ratio < 0.02 THEN 'rejected'
            WHEN ratio < 20 THEN 'kept'
            ELSE 'undecided' END AS two_sided_verdict
FROM call_benchmark
