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
per_edition AS (
    SELECT edition_id, year, ad_category, sum(ad_revenue_in_inr) AS revenue, count(*) AS lines
    FROM prep WHERE year BETWEEN 2019 AND 2024 AND ad_revenue_in_inr IS NOT NULL
    GROUP BY edition_id, year, ad_category
),
by_tier AS (
    SELECT c.tier, p.year, p.ad_category, CAST(sum(p.revenue) AS DECIMAL(28,2)) AS revenue_inr, sum(p.lines) AS line_count
    FROM per_edition p JOIN bridge b ON b.edition_id = p.edition_id JOIN city_dim c ON c.city_id = b.city_id
    GROUP BY c.tier, p.year, p.ad_category
),
with_total AS (
    SELECT *, CAST(sum(revenue_inr) OVER (PARTITION BY tier, year) AS DECIMAL(28,2)) AS total FROM by_tier
)
SELECT t.tier, CAST(t.year AS INTEGER) AS year, t.ad_category, d.standard_ad_category AS category_name, t.revenue_inr,
    CAST(t.line_count AS BIGINT) AS line_count,
    CASE WHEN t.total = 0 THEN NULL ELSE
        CAST(CAST(sign(CAST(t.revenue_inr * 100 AS HUGEINT)) * sign(CAST(t.total * 100 AS HUGEINT))
              * ((2 * abs(CAST(t.revenue_inr * 100 AS HUGEINT)) * 100 * 100 + abs(CAST(t.total * 100 AS HUGEINT)))
                 // (2 * abs(CAST(t.total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(7,2))
    END AS share_pct
FROM with_total t LEFT JOIN ad_category_dim d ON d.ad_category_id = t.ad_category
