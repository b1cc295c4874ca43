-- uses: reasonable_rows, entry_tiers, latest_round
SELECT *, round = (FROM latest_round) AS is_live
FROM reasonable_rows LEFT JOIN entry_tiers USING (quote_id)
QUALIFY row_number() OVER (PARTITION BY part_no, manufacturer, distributor, region, item_key, round
                           ORDER BY quote_date DESC, quote_id DESC) = 1
