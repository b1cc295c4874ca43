-- uses: click_totals
SELECT * FROM click_totals
ORDER BY click_count DESC NULLS LAST, part_no NULLS LAST, manufacturer NULLS LAST
LIMIT 1500
