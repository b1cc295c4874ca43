SELECT part_no, part_class, part_category,
       (sum(count(*)) OVER (PARTITION BY part_no))::BIGINT AS n_rows, count(*) AS n_agreeing
FROM (SELECT DISTINCT log_id, upper(trim(part_no, ' ')) AS part_no, part_class, part_category
      FROM click_log)
WHERE part_no <> '' AND part_class IS NOT NULL AND part_category IS NOT NULL
GROUP BY part_no, part_class, part_category
QUALIFY row_number() OVER (PARTITION BY part_no
                           ORDER BY count(*) DESC, part_class, part_category) = 1
