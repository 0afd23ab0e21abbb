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
    SELECT city, year(month_date) AS year, sum(net_circulation) AS net FROM ks GROUP BY city, year(month_date)
),
st AS (
    SELECT city, year, CASE WHEN net < lag(net) OVER (PARTITION BY city ORDER BY year) THEN 1 ELSE 0 END AS step FROM y
)
SELECT city AS city_name,
    CASE WHEN count(DISTINCT year) = 6 AND sum(step) = 5 THEN 'Yes' ELSE 'No' END AS is_declining_print
FROM st GROUP BY city
