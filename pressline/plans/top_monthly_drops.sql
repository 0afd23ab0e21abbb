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
cs AS (
    SELECT c.city, s.month_date, s.edition_id, s.normalized_month, s.net_circulation
    FROM cur s JOIN city_dim c ON c.city_id = s.city_id
    WHERE s.month_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
),
ordered AS (
    SELECT *, lag(net_circulation) OVER (PARTITION BY city ORDER BY month_date, edition_id) AS prev_net_circulation
    FROM cs
)
SELECT city AS city_name, normalized_month AS month_yyyy_mm, prev_net_circulation, net_circulation,
    prev_net_circulation - net_circulation AS drop_amount
FROM ordered
WHERE prev_net_circulation IS NOT NULL AND net_circulation IS NOT NULL AND prev_net_circulation - net_circulation > 0
ORDER BY drop_amount DESC, city, month_date, edition_id
LIMIT 3
