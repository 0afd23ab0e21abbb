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
d AS (SELECT DISTINCT * FROM edition_sales)
SELECT d.edition_id, d.month_date, count(*) AS versions, min(d.loaded_at) AS first_loaded_at,
    max(d.loaded_at) AS last_loaded_at, min(d.net_circulation) AS min_net, max(d.net_circulation) AS max_net,
    any_value(cur.net_circulation) AS current_net
FROM d JOIN cur ON cur.edition_id = d.edition_id AND cur.month_date = d.month_date
GROUP BY d.edition_id, d.month_date HAVING count(*) >= 2
