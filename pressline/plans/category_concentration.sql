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
tot AS (
    SELECT year, sum(ad_revenue_in_inr) AS total FROM prep WHERE year IS NOT NULL GROUP BY year
),
cat AS (
    SELECT p.year, c.standard_ad_category AS category_name, sum(p.ad_revenue_in_inr) AS revenue
    FROM prep p JOIN ad_category_dim c ON c.ad_category_id = p.ad_category
    WHERE p.year IS NOT NULL
    GROUP BY p.year, c.standard_ad_category
),
shares AS (
    SELECT cat.year, cat.category_name, CAST(cat.revenue AS DECIMAL(28,2)) AS category_revenue,
        CAST(tot.total AS DECIMAL(28,2)) AS total_revenue_year,
        CASE WHEN (tot.total) IS NULL OR (tot.total) = 0 OR (cat.revenue * 100) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((cat.revenue * 100) * 100 AS HUGEINT) < 0) <> (CAST((tot.total) * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((cat.revenue * 100) * 100 AS HUGEINT)) * 100 + abs(CAST((tot.total) * 100 AS HUGEINT))) // (2 * abs(CAST((tot.total) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(7,2)) END AS pct_of_year_total,
        CAST(rank() OVER (PARTITION BY cat.year ORDER BY cat.revenue DESC NULLS LAST) AS INTEGER) AS category_rank
    FROM cat JOIN tot ON tot.year = cat.year
)
SELECT year, category_name, category_revenue, total_revenue_year, pct_of_year_total,
    CASE WHEN pct_of_year_total > 50 THEN 'Yes' ELSE 'No' END AS exceeds_50_pct
FROM shares WHERE category_rank = 1 ORDER BY year, category_name
