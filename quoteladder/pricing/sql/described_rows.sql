-- Every raw quote with its normalised columns; quote_date and round are null without a date.
SELECT * REPLACE (
           day AS quote_date,
           upper(part_no) AS part_no,
           upper(quoted_part_no) AS quoted_part_no,
           coalesce(nullif(nullif(package_type, ''), 'null'), 'Unspecified') AS package_type,
           coalesce(nullif(nullif(custom_date_code, ''), 'null'), 'Unspecified') AS custom_date_code,
           coalesce(nullif(nullif(date_code, ''), 'null'), 'Unspecified') AS date_code,
           coalesce(nullif(nullif(distributor_item_no, ''), 'null'), 'Unspecified')
               AS distributor_item_no),
       (24 * (year(day) - 2024) + 2 * month(day) - if(dayofmonth(day) <= 14, 1, 0))::INT AS round,
       CASE WHEN lower(stock_indicator) LIKE '%americas%' THEN 'Americas'
            WHEN lower(stock_indicator) LIKE '%europe%' THEN 'Europe'
            WHEN lower(stock_indicator) LIKE '%asia%' THEN 'Asia'
            ELSE 'Unspecified' END AS region,
       concat_ws('|', 'distributor' || distributor, 'din=' || distributor_item_no,
                 'package=' || package_type, 'custom_dateCode=' || custom_date_code,
                 'dateCode=' || date_code, 'minQty=' || min_quantity,
                 'multiple=' || package_multiple) AS item_key
FROM (SELECT *, CASE WHEN regexp_full_match(quote_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND quote_date >= '0001' THEN try_cast(quote_date AS DATE) END AS day
      FROM raw_quotes)
