-- uses: offer_rows, latest_round
SELECT part_no, manufacturer, distributor, region, item_key, later::INT AS round,
       arg_max(entry_price, seen) AS entry_price, (later - max(seen))::INT AS age_rounds,
       count(recent) AS n_observed, min(recent) AS min_price,
       quantile_disc(recent, 0.5) AS median_price, max(recent) AS max_price
FROM (SELECT *, round AS seen, CASE WHEN round >= later - 6 THEN entry_price END AS recent
      FROM offer_rows, generate_series(round, 24) rounds(later)
      WHERE entry_price IS NOT NULL AND later <= (FROM latest_round))
GROUP BY part_no, manufacturer, distributor, region, item_key, later
