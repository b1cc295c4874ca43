-- uses: answered_numbers, alias_links, part_alias_groups, current_prices
WITH RECURSIVE walks(part_no, other, hops, group_size) AS (
    SELECT part_no, part_no, 0, group_size
    FROM part_alias_groups
    WHERE part_no IN (SELECT asked FROM answered_numbers EXCEPT SELECT part_no FROM current_prices)
    UNION
    SELECT part_no, b, hops + 1, group_size
    FROM walks JOIN alias_links ON a = other
    WHERE hops < group_size
)
SELECT part_no, CASE WHEN price > 0 THEN hops END AS hops, substitute_part_no,
       price AS substitute_price
FROM walks
LEFT JOIN (SELECT part_no AS substitute_part_no, min(price) AS price
           FROM current_prices
           GROUP BY part_no) ON substitute_part_no = other
QUALIFY row_number() OVER (PARTITION BY part_no ORDER BY price IS NULL, walks.hops, other) = 1
