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
m AS (
    SELECT s.city_id, s.month_date, sum(s.net_circulation) AS net
    FROM cur s JOIN city_dim c ON c.city_id = s.city_id
    WHERE s.month_date BETWEEN DATE '2018-12-01' AND DATE '2024-12-31'
    GROUP BY s.city_id, s.month_date
),
p AS (
    SELECT a.city_id, a.month_date, (b.net IS NOT NULL AND a.net IS NOT NULL AND a.net < b.net) AS declining
    FROM m a LEFT JOIN m b ON b.city_id = a.city_id AND b.month_date = a.month_date - INTERVAL 1 MONTH
    WHERE a.month_date >= DATE '2019-01-01'
),
d AS (
    SELECT city_id, month_date,
        (year(month_date) * 12 + month(month_date)) - row_number() OVER (PARTITION BY city_id ORDER BY month_date) AS grp
    FROM p WHERE declining
),
runs AS (SELECT city_id, grp, count(*) AS len, max(month_date) AS end_month FROM d GROUP BY city_id, grp),
best AS (
    SELECT city_id, max(len) AS longest FROM runs GROUP BY city_id
)
SELECT c.city_id, CAST(coalesce(b.longest, 0) AS INTEGER) AS longest_run,
    (SELECT min(r.end_month) FROM runs r WHERE r.city_id = c.city_id AND r.len = b.longest) AS run_end_month
FROM (SELECT DISTINCT city_id FROM p) c LEFT JOIN best b ON b.city_id = c.city_id
