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
SELECT upper(regexp_replace(c.state, '^\s+|\s+$', '', 'g')) AS state_key, CAST(year(s.month_date) AS INTEGER) AS year,
    CAST(sum(s.net_circulation) AS BIGINT) AS net_circulation, count(DISTINCT s.city_id) AS city_count
FROM cur s JOIN city_dim c ON c.city_id = s.city_id
WHERE year(s.month_date) BETWEEN 2019 AND 2024
GROUP BY upper(regexp_replace(c.state, '^\s+|\s+$', '', 'g')), year(s.month_date)
