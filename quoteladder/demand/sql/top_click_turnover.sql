-- uses: monthly_clicks
WITH lists AS (
    SELECT *, (row_number() OVER (
               PARTITION BY click_month
               ORDER BY click_count DESC NULLS LAST, part_no NULLS LAST, manufacturer NULLS LAST
           ))::INT AS place
    FROM monthly_clicks
    QUALIFY place <= 1500
)
SELECT *
FROM (SELECT coalesce(this.click_month, (past.click_month + INTERVAL 1 MONTH)::DATE) AS click_month,
             coalesce(this.part_no, past.part_no) AS part_no,
             coalesce(this.manufacturer, past.manufacturer) AS manufacturer,
             this.place AS click_rank, this.click_count, past.place AS previous_rank,
             CASE WHEN this.place + past.place > 0 THEN 'stayed'
                  WHEN this.place > 0 THEN 'entered'
                  ELSE 'left' END AS movement
      FROM lists this
      FULL JOIN lists past ON this.click_month = past.click_month + INTERVAL 1 MONTH
                          AND this.part_no IS NOT DISTINCT FROM past.part_no
                          AND this.manufacturer IS NOT DISTINCT FROM past.manufacturer)
WHERE click_month IN (SELECT click_month FROM lists)
