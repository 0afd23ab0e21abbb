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
r AS (
    SELECT p.edition_id, p.year, p.quarter_num, c.standard_ad_category AS category_name, p.ad_revenue_in_inr
    FROM prep p JOIN ad_category_dim c ON c.ad_category_id = p.ad_category
    WHERE p.year BETWEEN 2019 AND 2024 AND p.ad_revenue_in_inr IS NOT NULL
),
f AS (
    SELECT year, category_name,
        quantile_cont(CAST(ad_revenue_in_inr AS DOUBLE), 0.75)
          + 3 * (quantile_cont(CAST(ad_revenue_in_inr AS DOUBLE), 0.75) - quantile_cont(CAST(ad_revenue_in_inr AS DOUBLE), 0.25)) AS upper_fence
    FROM r GROUP BY year, category_name
)
SELECT r.edition_id, r.year, r.quarter_num, r.category_name, r.ad_revenue_in_inr, f.upper_fence
FROM r JOIN f ON f.year = r.year AND f.category_name = r.category_name
WHERE CAST(r.ad_revenue_in_inr AS DOUBLE) > f.upper_fence
