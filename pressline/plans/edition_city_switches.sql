WITH cur AS (
    SELECT edition_id, city_id, month_date, normalized_month, copies_sold, copies_returned, net_circulation, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY edition_id, month_date
            ORDER BY loaded_at DESC NULLS LAST, net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST,
                     copies_returned DESC NULLS LAST, city_id DESC NULLS LAST, normalized_month DESC NULLS LAST) AS rn
        FROM edition_sales
    ) WHERE rn = 1
),seq AS (
    SELECT edition_id, month_date, city_id,
        lag(month_date) OVER (PARTITION BY edition_id ORDER BY month_date) AS prev_month,
        lag(city_id) OVER (PARTITION BY edition_id ORDER BY month_date) AS from_city_id
    FROM cur WHERE edition_id IS NOT NULL AND month_date IS NOT NULL
)
SELECT edition_id, strftime(month_date, '%Y-%m') AS month, strftime(prev_month, '%Y-%m') AS previous_month,
    from_city_id, city_id AS to_city_id, CAST(date_diff('month', prev_month, month_date) AS BIGINT) AS months_since_previous
FROM seq WHERE prev_month IS NOT NULL AND city_id IS DISTINCT FROM from_city_id
