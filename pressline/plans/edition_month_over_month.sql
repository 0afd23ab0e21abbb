WITH cur AS (
    SELECT edition_id, city_id, month_date, normalized_month, copies_sold, copies_returned, net_circulation, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY edition_id, month_date
            ORDER BY loaded_at DESC NULLS LAST, net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST,
                     copies_returned DESC NULLS LAST, city_id DESC NULLS LAST, normalized_month DESC NULLS LAST) AS rn
        FROM edition_sales
    ) WHERE rn = 1
)
SELECT edition_id, month_date, city_id, net_circulation,
    lag(month_date) OVER w AS prev_month_date, lag(net_circulation) OVER w AS prev_net_circulation,
    net_circulation - lag(net_circulation) OVER w AS change,
    CAST((year(month_date) * 12 + month(month_date)) - (year(lag(month_date) OVER w) * 12 + month(lag(month_date) OVER w)) AS INTEGER) AS months_gap
FROM cur WINDOW w AS (PARTITION BY edition_id ORDER BY month_date)
