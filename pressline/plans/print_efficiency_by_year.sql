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
agg AS (
    SELECT city_id, CAST(year(month_date) AS INTEGER) AS year,
        CAST(sum(CASE WHEN copies_sold IS NOT NULL AND copies_returned IS NOT NULL THEN copies_sold + copies_returned END) AS BIGINT) AS copies_printed,
        CAST(sum(net_circulation) AS BIGINT) AS net_circulation
    FROM cur WHERE year(month_date) BETWEEN 2019 AND 2024
    GROUP BY city_id, year(month_date)
),
eff AS (
    SELECT a.city_id, c.city, a.year, a.copies_printed, a.net_circulation,
        CASE WHEN (a.copies_printed) IS NULL OR (a.copies_printed) = 0 OR (a.net_circulation) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((a.net_circulation) AS HUGEINT) < 0) <> (CAST((a.copies_printed) AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((a.net_circulation) AS HUGEINT)) * 10000 + abs(CAST((a.copies_printed) AS HUGEINT))) // (2 * abs(CAST((a.copies_printed) AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) END AS efficiency_ratio
    FROM agg a JOIN city_dim c ON c.city_id = a.city_id
)
SELECT city_id, city, year, copies_printed, net_circulation, efficiency_ratio,
    CAST(rank() OVER (PARTITION BY year ORDER BY efficiency_ratio DESC NULLS LAST) AS INTEGER) AS efficiency_rank
FROM eff
