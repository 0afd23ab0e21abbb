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
)
SELECT city_id, city, count(DISTINCT year(month_date)) AS years_present,
    count(DISTINCT month_date) AS months_present,
    CASE WHEN count(DISTINCT year(month_date)) = 6 THEN 'Yes' ELSE 'No' END AS complete
FROM ks GROUP BY city_id, city
