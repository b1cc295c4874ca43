-- uses: ladder_tiers
SELECT *
FROM (SELECT quote_id, distributor, count(*)::INT AS n_tiers,
             bool_or(quantity IS NULL OR price IS NULL) AS has_null,
             bool_or(quantity <= 0) IS TRUE AS bad_quantity,
             bool_or(price <= 0 OR NOT isfinite(price)) IS TRUE AS bad_price,
             count(DISTINCT quantity) < count(quantity) AS repeated_quantity,
             bool_or(quantity < greatest_so_far) IS TRUE AS unsorted,
             bool_or(is_effective AND price > lowest_so_far) AS rising_price,
             (min_quantity >= 1 AND min(quantity) FILTER (is_effective) > min_quantity) IS TRUE
                 AS starts_above_minimum
      FROM (SELECT *, max(quantity) OVER (PARTITION BY quote_id ORDER BY tier_no) AS greatest_so_far,
                   min(price) OVER (PARTITION BY quote_id, is_effective ORDER BY quantity)
                       AS lowest_so_far
            FROM ladder_tiers)
      JOIN (SELECT DISTINCT quote_id, distributor, min_quantity FROM raw_quotes) USING (quote_id)
      GROUP BY quote_id, distributor, min_quantity)
WHERE has_null OR bad_quantity OR bad_price OR repeated_quantity OR unsorted OR rising_price
   OR starts_above_minimum
