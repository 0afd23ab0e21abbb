WITH g AS (
    SELECT currency AS raw_currency, CASE WHEN upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) = 'IN RUPEES' THEN 'INR' ELSE upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) END AS currency, count(*) AS row_count,
        CAST(sum(ad_revenue) AS DECIMAL(28,2)) AS raw_amount, count(ad_revenue) AS with_amount
    FROM ad_bookings GROUP BY currency
)
SELECT g.raw_currency, g.currency, r.inr_per_unit, g.row_count, g.raw_amount,
    CASE WHEN r.inr_per_unit IS NOT NULL THEN g.with_amount ELSE 0 END AS converted_rows
FROM g LEFT JOIN currency_rates r ON r.currency = g.currency
