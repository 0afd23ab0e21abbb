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
ks AS (
    SELECT s.*, c.city FROM cur s JOIN city_dim c ON c.city_id = s.city_id
    WHERE year(s.month_date) BETWEEN 2019 AND 2024
),
y AS (
    SELECT city_id, year(month_date) AS year, sum(net_circulation) AS net FROM ks GROUP BY city_id, year(month_date)
)
SELECT city_id, CAST(count(*) AS INTEGER) AS years_used,
    regr_slope(CAST(net AS DOUBLE), CAST(year AS DOUBLE)) AS slope,
    regr_intercept(CAST(net AS DOUBLE), CAST(year AS DOUBLE)) + regr_slope(CAST(net AS DOUBLE), CAST(year AS DOUBLE)) * 2025 AS forecast,
    CASE WHEN var_pop(CAST(net AS DOUBLE)) <> 0 THEN regr_r2(CAST(net AS DOUBLE), CAST(year AS DOUBLE)) END AS r_squared
FROM y WHERE net IS NOT NULL GROUP BY city_id HAVING count(*) >= 3
