WITH pl AS (
    SELECT platform, launch_month,
        CASE WHEN regexp_matches(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-(0[1-9]|1[0-2]|[1-9])$')
             THEN make_date(CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 1, 4) AS INTEGER), CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 6) AS INTEGER), 1) END AS month_date,
        ad_category_id, dev_cost, marketing_cost, users_reached, downloads_or_accesses, avg_bounce_rate,
        cumulative_feedback_from_customers
    FROM digital_pilot
),
g AS (
    SELECT c.standard_ad_category AS category_name, count(DISTINCT p.platform) AS platform_count,
        CAST(sum(p.users_reached) AS BIGINT) AS users_reached,
        sum(CASE WHEN p.avg_bounce_rate IS NOT NULL THEN p.avg_bounce_rate * p.users_reached END) AS num,
        sum(CASE WHEN p.avg_bounce_rate IS NOT NULL THEN p.users_reached END) AS den
    FROM pl p JOIN ad_category_dim c ON c.ad_category_id = p.ad_category_id
    WHERE year(p.month_date) = 2021 GROUP BY c.standard_ad_category
)
SELECT category_name, platform_count, users_reached, CASE WHEN (den) IS NULL OR (den) = 0 OR (num) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((num) * 100 AS HUGEINT) < 0) <> (CAST((den) * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((num) * 100 AS HUGEINT)) * 100 + abs(CAST((den) * 100 AS HUGEINT))) // (2 * abs(CAST((den) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(7,2)) END AS weighted_bounce_rate FROM g
