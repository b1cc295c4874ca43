-- uses: click_totals
SELECT row_number() OVER ranking AS click_rank, *,
       (sum(click_count) OVER ranking)::BIGINT AS cumulative_clicks,
       cumulative_clicks / sum(click_count) OVER () AS cumulative_share
FROM click_totals
WHERE click_count > 0
WINDOW ranking AS (ORDER BY click_count DESC NULLS LAST, part_no NULLS LAST, manufacturer NULLS LAST)
