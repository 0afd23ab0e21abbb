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
timed AS (
    SELECT edition_id, year, quarter_num, ad_revenue_in_inr,
        epoch_us(received_at) - epoch_us(CAST(make_date(year, (quarter_num - 1) * 3 + 1, 1) + INTERVAL 3 MONTH AS TIMESTAMP)) AS delay_us
    FROM prep WHERE year IS NOT NULL AND received_at IS NOT NULL
),
g AS (
    SELECT edition_id, year, quarter_num, count(*) AS line_count,
        count(*) FILTER (WHERE delay_us >= 90 * 86400000000) AS late_lines,
        CAST(sum(ad_revenue_in_inr) FILTER (WHERE delay_us >= 90 * 86400000000) AS DECIMAL(28,2)) AS late_revenue_inr,
        CAST(max(floor(delay_us / 86400000000)) AS BIGINT) AS max_delay_days
    FROM timed GROUP BY edition_id, year, quarter_num
)
SELECT edition_id, CAST(year AS INTEGER) AS year, CAST(quarter_num AS INTEGER) AS quarter_num,
    CAST(line_count AS BIGINT) AS line_count, CAST(late_lines AS BIGINT) AS late_lines, late_revenue_inr, max_delay_days
FROM g WHERE late_lines > 0
