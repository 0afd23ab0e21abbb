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
)
SELECT
    (SELECT count(*) FROM ad_bookings) AS total_rows,
    (SELECT count(*) FROM ad_bookings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_bookings)) AS repeated_rows,
    (SELECT count(*) FROM prep WHERE year IS NULL) AS unparsed_quarter,
    (SELECT count(*) FROM prep WHERE ad_revenue IS NULL) AS null_amount,
    (SELECT count(*) FROM prep WHERE ad_revenue IS NOT NULL AND ad_revenue_in_inr IS NULL) AS no_rate,
    (SELECT count(*) FROM prep WHERE ad_category NOT IN (SELECT ad_category_id FROM ad_category_dim)) AS unknown_category,
    (SELECT count(*) FROM prep WHERE year < 2019 OR year > 2024) AS outside_years,
    (SELECT count(*) FROM prep WHERE year IS NOT NULL AND epoch_us(received_at) >= (epoch_us(CAST(make_date(year, (quarter_num - 1) * 3 + 1, 1) + INTERVAL 3 MONTH AS TIMESTAMP))) + 90 * 86400000000) AS late_rows,
    (SELECT count(*) FROM prep WHERE ad_revenue < 0) AS negative_amount
