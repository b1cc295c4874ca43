-- uses: clean_rows
SELECT quote_id, i::INT AS tier_no, part_no, manufacturer, distributor, t.quantity,
       CASE WHEN isfinite(t.price) THEN t.price END AS price
FROM clean_rows, unnest(tiers) WITH ORDINALITY u(t, i)
