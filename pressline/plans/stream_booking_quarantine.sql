WITH prep AS (
    SELECT b.edition_id, b.ad_category, b.quarter, b.year, b.quarter_num, b.ad_revenue, b.currency, b.raw_currency,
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
            ad_revenue, CASE WHEN upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) = 'IN RUPEES' THEN 'INR' ELSE upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) END AS currency, currency AS raw_currency, comments, received_at
        FROM ad_bookings
    ) b LEFT JOIN currency_rates r ON r.currency = b.currency
)
SELECT edition_id, ad_category, quarter, ad_revenue, raw_currency AS currency, comments, received_at,
    CASE WHEN year IS NULL THEN 'bad_quarter' WHEN ad_revenue_in_inr IS NULL THEN 'no_amount' ELSE 'unknown_category' END AS reason
FROM prep
WHERE year IS NULL OR ad_revenue_in_inr IS NULL OR ad_category NOT IN (SELECT ad_category_id FROM ad_category_dim)
