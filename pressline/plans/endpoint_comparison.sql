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
    SELECT b.city_id, p.year, sum(p.ad_revenue_in_inr * b.sales_rows) AS revenue,
        sum(b.sales_rows) AS lines, sum(CASE WHEN p.ad_revenue_in_inr IS NULL THEN b.sales_rows ELSE 0 END) AS unconverted
    FROM prep p JOIN bridge b ON b.edition_id = p.edition_id
    WHERE p.year IN (2019, 2024)
    GROUP BY b.city_id, p.year
),
cc AS (
    SELECT c.city, year(s.month_date) AS year, s.city_id, sum(s.net_circulation) AS v
    FROM cur s JOIN city_dim c ON c.city_id = s.city_id
    WHERE year(s.month_date) IN (2019, 2024)
    GROUP BY c.city, year(s.month_date), s.city_id
),
circ AS (
    SELECT city, max(CASE WHEN year = 2019 THEN v END) AS c0, max(CASE WHEN year = 2024 THEN v END) AS c1 FROM cc GROUP BY city
),
rv AS (
    SELECT c.city, max(CASE WHEN r.year = 2019 THEN r.revenue END) AS r0, max(CASE WHEN r.year = 2024 THEN r.revenue END) AS r1
    FROM crev r JOIN city_dim c ON c.city_id = r.city_id GROUP BY c.city
),
lab AS (
    SELECT circ.city, c0, c1, r0, r1,
        CASE WHEN c1 > c0 THEN 'Increase' WHEN c1 < c0 THEN 'Decrease' ELSE 'No Change' END AS ct,
        CASE WHEN r1 > r0 THEN 'Increase' WHEN r1 < r0 THEN 'Decrease' ELSE 'No Change' END AS rt
    FROM circ JOIN rv ON rv.city = circ.city
)
SELECT city AS city_name, CAST(c0 AS BIGINT) AS circulation_2019, CAST(c1 AS BIGINT) AS circulation_2024, ct AS circulation_trend,
    CAST(r0 AS DECIMAL(28,2)) AS revenue_2019, CAST(r1 AS DECIMAL(28,2)) AS revenue_2024, rt AS revenue_trend,
    CASE WHEN ct = 'Decrease' AND rt = 'Decrease' THEN 'Both Declined'
         WHEN ct = 'Increase' AND rt = 'Increase' THEN 'Both Improved' ELSE 'Mixed Trend' END AS overall_trend
FROM lab ORDER BY city
