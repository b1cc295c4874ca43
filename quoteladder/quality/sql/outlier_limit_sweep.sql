-- uses: call_benchmark
SELECT ratio_limit, max_ratio_limit, count(ratio) AS n_judged, count(*) FILTER (hit) AS n_rejected,
       count(DISTINCT (part_no, manufacturer)) FILTER (hit) AS n_parts,
       count(DISTINCT distributor) FILTER (hit) AS n_distributors
FROM (SELECT *, ratio > ratio_limit OR max_ratio > max_ratio_limit
                OR ratio < 0 OR max_ratio < 0 AS hit
      FROM (SELECT ratio_limit, unnest([10, 50, 100]) AS max_ratio_limit
            FROM unnest([2, 5, 10, 20, 50]) limits(ratio_limit))
      LEFT JOIN call_benchmark ON ratio IS NOT NULL)
GROUP BY ratio_limit, max_ratio_limit
