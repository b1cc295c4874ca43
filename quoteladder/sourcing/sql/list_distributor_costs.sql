-- uses: possible_orders, request_best_offer
SELECT list_id, distributor, n_lines, count(*) AS n_covered, sum(own_cost) AS total_cost,
       sum(best.total_cost) AS best_mixed_cost, count(*) = n_lines AS covers_all
FROM (SELECT *, count(*) OVER (PARTITION BY list_id) AS n_lines
      FROM (SELECT request_id, list_id, total_cost FROM request_best_offer)) best
JOIN (SELECT request_id, distributor, min(total_cost) AS own_cost
      FROM possible_orders
      GROUP BY request_id, distributor) USING (request_id)
GROUP BY list_id, distributor, n_lines
