WITH cur AS (
    SELECT edition_id, city_id, month_date, normalized_month, copies_sold, copies_returned, net_circulation, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY edition_id, month_date
            ORDER BY loaded_at DESC NULLS LAST, net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST,
                     copies_returned DESC NULLS LAST, city_id DESC NULLS LAST, normalized_month DESC NULLS LAST) AS rn
        FROM edition_sales
    ) WHERE rn = 1
),rated AS (
    SELECT edition_id, city_id, month_date, copies_sold, copies_returned,
        CAST(copies_returned AS DOUBLE) / CAST(copies_sold AS DOUBLE) AS return_rate
    FROM cur
    WHERE edition_id IS NOT NULL AND copies_sold IS NOT NULL AND copies_returned IS NOT NULL AND copies_sold > 0
),
usual AS (
    SELECT edition_id, count(*) AS months_rated, quantile_cont(return_rate, 0.5) AS usual_return_rate
    FROM rated GROUP BY edition_id
)
SELECT r.edition_id, r.city_id, strftime(r.month_date, '%Y-%m') AS month, r.copies_sold, r.copies_returned,
    round(r.return_rate, 4) AS return_rate, round(u.usual_return_rate, 4) AS usual_return_rate,
    CAST(u.months_rated AS BIGINT) AS months_rated
FROM rated r JOIN usual u ON u.edition_id = r.edition_id
WHERE r.return_rate >= 2.0 * u.usual_return_rate AND r.return_rate - u.usual_return_rate >= 0.05
