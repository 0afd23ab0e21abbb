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
SELECT * FROM cur
