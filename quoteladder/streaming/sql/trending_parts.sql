SELECT window_start,
       (row_number() OVER (PARTITION BY window_start
                           ORDER BY sum(n_clicks) DESC, part_no, manufacturer))::INT AS place,
       part_no, manufacturer, sum(n_clicks)::BIGINT AS click_count
FROM (SELECT *, clicked_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM (SELECT DISTINCT * FROM click_log))
WHERE website = 'site_a' AND part_no IS NOT NULL AND manufacturer IS NOT NULL AND n_clicks > 0
  AND loaded_at <= clicked_at + INTERVAL 72 HOUR
GROUP BY window_start, part_no, manufacturer
QUALIFY place <= 20
