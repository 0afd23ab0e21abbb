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
    SELECT city_id, CAST(year(month_date) AS INTEGER) AS year, CAST(sum(net_circulation) AS BIGINT) AS net_circulation
    FROM ks GROUP BY city_id, year(month_date)
)
SELECT city_id, year, net_circulation,
    lag(year) OVER w AS prev_year, lag(net_circulation) OVER w AS prev_net_circulation,
    CASE WHEN net_circulation < lag(net_circulation) OVER w THEN 1 ELSE 0 END AS decline_step
FROM y WINDOW w AS (PARTITION BY city_id ORDER BY year)
