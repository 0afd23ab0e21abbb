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
prep AS (
    SELECT b.edition_id, b.ad_category, b.quarter, b.year, b.quarter_num, b.ad_revenue, b.currency,
           CAST(round(b.ad_revenue * r.inr_per_unit, 2) AS DECIMAL(18,2)) AS ad_revenue_in_inr,
           b.comments, b.received_at
    FROM (
        SELECT edition_id, ad_category, quarter,
            CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 4, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 9, 4) AS INTEGER) END AS year,
            CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 2, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 7, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 1) AS INTEGER) END AS quarter_num,
            ad_revenue, CASE WHEN upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) = 'IN RUPEES' THEN 'INR' ELSE upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) END AS currency, comments, received_at
        FROM ad_bookings
    ) b LEFT JOIN currency_rates r ON r.currency = b.currency
),
bridge AS (
    SELECT s.edition_id, s.city_id, count(*) AS sales_rows
    FROM cur s WHERE s.city_id IN (SELECT city_id FROM city_dim)
    GROUP BY s.edition_id, s.city_id
),
crev AS (
    SELECT b.city_id, p.year, sum(p.ad_revenue_in_inr * 1) AS revenue,
        sum(1) AS lines, sum(CASE WHEN p.ad_revenue_in_inr IS NULL THEN 1 ELSE 0 END) AS unconverted
    FROM prep p JOIN bridge b ON b.edition_id = p.edition_id
    WHERE p.year BETWEEN 2019 AND 2024
    GROUP BY b.city_id, p.year
),
net AS (
    SELECT s.city_id, c.city, year(s.month_date) AS year, sum(s.net_circulation) AS net_circulation
    FROM cur s JOIN city_dim c ON c.city_id = s.city_id
    WHERE year(s.month_date) BETWEEN 2019 AND 2024
    GROUP BY s.city_id, c.city, year(s.month_date)
),
joined AS (
    SELECT n.city_id, n.city, n.year, n.net_circulation,
        CASE WHEN r.lines IS NULL THEN CAST(0 AS DECIMAL(28,2)) ELSE CAST(r.revenue AS DECIMAL(28,2)) END AS revenue_inr,
        coalesce(r.lines, 0) AS line_count, coalesce(r.unconverted, 0) AS unconverted_lines
    FROM net n LEFT JOIN crev r ON r.city_id = n.city_id AND r.year = n.year
)
SELECT city_id, city, year, CAST(net_circulation AS BIGINT) AS net_circulation, revenue_inr,
    CAST(line_count AS BIGINT) AS line_count, CAST(unconverted_lines AS BIGINT) AS unconverted_lines,
    CASE WHEN net_circulation > 0 AND revenue_inr IS NOT NULL THEN
        CAST(CAST(sign(CAST(revenue_inr * 100 AS HUGEINT))
                  * ((2 * abs(CAST(revenue_inr * 100 AS HUGEINT)) * 1000 + CAST(net_circulation AS HUGEINT))
                     // (2 * CAST(net_circulation AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(28,2))
    END AS revenue_per_thousand_copies
FROM joined
