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
    SELECT city_id, city, year(month_date) AS year, CAST(sum(net_circulation) AS BIGINT) AS net
    FROM ks GROUP BY city_id, city, year(month_date)
)
SELECT city_id, city,
    NULLIF(string_agg(CASE WHEN net IS NOT NULL THEN CAST(year AS VARCHAR) || ':' || CAST(net AS VARCHAR) END, ' -> ' ORDER BY year), '') AS circulation_trend
FROM y GROUP BY city_id, city
