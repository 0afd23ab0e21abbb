WITH prep AS (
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
q AS (
    SELECT c.standard_ad_category AS category_name, p.year, p.quarter_num, CAST(sum(p.ad_revenue_in_inr) AS DECIMAL(28,2)) AS revenue_inr
    FROM prep p JOIN ad_category_dim c ON c.ad_category_id = p.ad_category
    WHERE p.year IS NOT NULL GROUP BY c.standard_ad_category, p.year, p.quarter_num
)
SELECT category_name, year, quarter_num, revenue_inr,
    lag(year) OVER w AS prev_year, lag(quarter_num) OVER w AS prev_quarter_num, lag(revenue_inr) OVER w AS prev_revenue_inr,
    CAST(revenue_inr - lag(revenue_inr) OVER w AS DECIMAL(29,2)) AS change
FROM q WINDOW w AS (PARTITION BY category_name ORDER BY year, quarter_num)
