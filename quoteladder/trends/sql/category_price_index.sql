-- uses: offer_rounds, part_categories
WITH offers AS (
    SELECT offer_rounds.*, coalesce(part_class, 'Unspecified') AS part_class,
           coalesce(part_category, 'Unspecified') AS part_category
    FROM offer_rounds LEFT JOIN part_categories USING (part_no)
), matches AS (
    SELECT b.part_class, b.part_category, b.round, b.entry_price / a.entry_price AS change
    FROM offers a JOIN offers b USING (part_no, manufacturer, distributor, region, item_key, entry_quantity)
    WHERE b.round = a.round + 1 AND change > 0.05 AND change < 20
), grid AS (
    SELECT DISTINCT part_class, part_category,
           unnest((SELECT range(min(round), max(round) + 1) FROM offers))::INT AS round
    FROM offers
)
SELECT *, 100 * product(link) OVER (PARTITION BY part_class, part_category ORDER BY round)
          AS price_index
FROM (SELECT part_class, part_category, round, count(change) AS n_matches,
             coalesce(geomean(change), 1) AS link
      FROM grid NATURAL LEFT JOIN matches
      GROUP BY part_class, part_category, round)
