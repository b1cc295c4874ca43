SELECT date_trunc('month', clicked_at)::DATE AS click_month, part_no, manufacturer,
       sum(n_clicks)::BIGINT AS click_count
FROM click_log
WHERE website = 'site_a'
GROUP BY click_month, part_no, manufacturer
