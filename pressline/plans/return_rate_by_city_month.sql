WITH cur AS (
    SELECT edition_id, city_id, month_date, normalized_month, copies_sold, copies_returned, net_circulation, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY edition_id, month_date
            ORDER BY loaded_at DESC NULLS LAST, net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST,
                     copies_returned DESC NULLS LAST, city_id DESC NULLS LAST, normalized_month DESC NULLS LAST) AS rn
        FROM edition_sales
    ) WHERE rn = 1
),
g AS (
    SELECT s.city_id, s.month_date,
        CAST(sum(CASE WHEN copies_sold IS NOT NULL AND copies_returned IS NOT NULL THEN copies_sold END) AS BIGINT) AS copies_sold,
        CAST(sum(CASE WHEN copies_sold IS NOT NULL AND copies_returned IS NOT NULL THEN copies_returned END) AS BIGINT) AS copies_returned,
        count(*) FILTER (WHERE copies_sold IS NULL OR copies_returned IS NULL) AS rows_skipped
    FROM cur s JOIN city_dim c ON c.city_id = s.city_id
    GROUP BY s.city_id, s.month_date
)
SELECT city_id, month_date, copies_sold, copies_returned,
    CASE WHEN (copies_sold) IS NULL OR (copies_sold) = 0 OR (copies_returned) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((copies_returned) AS HUGEINT) < 0) <> (CAST((copies_sold) AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((copies_returned) AS HUGEINT)) * 10000 + abs(CAST((copies_sold) AS HUGEINT))) // (2 * abs(CAST((copies_sold) AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) END AS return_rate, rows_skipped
FROM g
