-- uses: answered_numbers, alias_links
WITH RECURSIVE reachable(part_no, other) AS (
    SELECT number, number
    FROM answered_numbers, unnest([asked, answered]) u(number)
    WHERE number IS NOT NULL
    UNION
    SELECT part_no, b FROM reachable JOIN alias_links ON a = other
)
SELECT part_no, min(other) AS group_part_no, count(*) AS group_size FROM reachable GROUP BY part_no
