-- uses: clean_rows
WITH readings AS (
    SELECT * FROM clean_rows
    WHERE part_no || manufacturer || distributor IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY part_no, manufacturer, distributor, region, item_key, quote_date
        ORDER BY quote_id DESC) = 1
), starts AS (
    SELECT *, row_number() OVER days AS reading_no, count(*) OVER offer AS n_all
    FROM readings
    WINDOW offer AS (PARTITION BY part_no, manufacturer, distributor, region, item_key),
           days AS (offer ORDER BY quote_date)
    QUALIFY tiers IS DISTINCT FROM lag(tiers) OVER days
)
SELECT part_no, manufacturer, distributor, region, item_key,
       (row_number() OVER history)::INT AS version_no,
       quote_date AS valid_from, lead(quote_date) OVER history AS valid_to,
       quote_id, len(tiers)::INT AS n_tiers,
       coalesce(lead(reading_no) OVER history, n_all + 1) - reading_no AS n_readings
FROM starts
WINDOW history AS (PARTITION BY part_no, manufacturer, distributor, region, item_key
                   ORDER BY quote_date)
