WITH cur AS (
    SELECT edition_id, city_id, month_date, normalized_month, copies_sold, copies_returned, net_circulation, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY edition_id, month_date
            ORDER BY loaded_at DESC NULLS LAST, net_circulation DESC NULLS LAST, copies_sold DESC NULLS LAST,
                     copies_returned DESC NULLS LAST, city_id DESC NULLS LAST, normalized_month DESC NULLS LAST) AS rn
        FROM edition_sales
    ) WHERE rn = 1
),per_edition AS (
    SELECT edition_id, min(month_date) AS first_month, max(month_date) AS last_month,
        count(*) AS months_reported, count(DISTINCT city_id) AS city_count
    FROM cur WHERE edition_id IS NOT NULL AND month_date IS NOT NULL
    GROUP BY edition_id
),
data_end AS (SELECT max(last_month) AS data_end FROM per_edition)
SELECT e.edition_id, strftime(e.first_month, '%Y-%m') AS first_month, strftime(e.last_month, '%Y-%m') AS last_month,
    CAST(e.months_reported AS BIGINT) AS months_reported,
    CAST(date_diff('month', e.first_month, e.last_month) + 1 - e.months_reported AS BIGINT) AS months_missed,
    CAST(e.city_count AS BIGINT) AS city_count,
    CAST(date_diff('month', e.last_month, d.data_end) AS BIGINT) AS months_since_last,
    CASE WHEN e.last_month = d.data_end THEN 'Yes' ELSE 'No' END AS active_at_end
FROM per_edition e CROSS JOIN data_end d
