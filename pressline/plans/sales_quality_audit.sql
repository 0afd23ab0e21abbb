WITH d AS (SELECT edition_id, city_id, month_date, normalized_month, copies_sold, copies_returned, net_circulation, loaded_at, count(*) AS n
    FROM edition_sales GROUP BY ALL)
SELECT
    CAST((SELECT count(*) FROM edition_sales) AS BIGINT) AS total_rows,
    CAST((SELECT count(*) FROM edition_sales) - (SELECT count(*) FROM d) AS BIGINT) AS duplicate_rows,
    (SELECT count(*) FROM (SELECT edition_id, month_date FROM d GROUP BY edition_id, month_date HAVING count(*) > 1)) AS restated_keys,
    (SELECT count(*) FROM edition_sales WHERE city_id IS NULL) AS null_city,
    (SELECT count(*) FROM edition_sales WHERE copies_sold IS NULL) AS null_sold,
    (SELECT count(*) FROM edition_sales WHERE copies_returned IS NULL) AS null_returned,
    (SELECT count(*) FROM edition_sales WHERE net_circulation IS NULL) AS null_net,
    (SELECT count(*) FROM edition_sales WHERE copies_sold IS NOT NULL AND copies_returned IS NOT NULL AND net_circulation IS NOT NULL
        AND net_circulation <> copies_sold - copies_returned) AS net_mismatch,
    (SELECT count(*) FROM edition_sales WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL)) AS unknown_city,
    (SELECT count(*) FROM edition_sales WHERE epoch_us(loaded_at) >= (epoch_us(CAST(date_trunc('month', month_date) + INTERVAL 1 MONTH AS TIMESTAMP))) + 60 * 86400000000) AS late_rows
