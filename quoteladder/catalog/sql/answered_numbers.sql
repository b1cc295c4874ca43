SELECT DISTINCT nullif(upper(trim(part_no, ' ')), '') AS asked,
       nullif(upper(trim(quoted_part_no, ' ')), '') AS answered
FROM raw_quotes
