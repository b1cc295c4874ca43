-- uses: offer_rows, latest_round
SELECT distributor, later::INT AS round, count(*) FILTER (present) AS n_present,
       count(*) FILTER (present AND NOT ever_before) AS n_new,
       count(*) FILTER (present AND just_before) AS n_kept,
       count(*) FILTER (present AND ever_before AND NOT just_before) AS n_returned,
       count(*) FILTER (just_before AND NOT present) AS n_gone
FROM (SELECT distributor, later, bool_or(round = later) AS present,
             bool_or(round = later - 1) AS just_before, bool_or(round < later) AS ever_before
      FROM offer_rows, generate_series(round, 24) rounds(later)
      WHERE later <= (FROM latest_round)
      GROUP BY part_no, manufacturer, distributor, region, item_key, later)
GROUP BY distributor, later
