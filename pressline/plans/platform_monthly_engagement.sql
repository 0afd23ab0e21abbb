WITH pl AS (
    SELECT platform, launch_month,
        CASE WHEN regexp_matches(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-(0[1-9]|1[0-2]|[1-9])$')
             THEN make_date(CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 1, 4) AS INTEGER), CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 6) AS INTEGER), 1) END AS month_date,
        ad_category_id, dev_cost, marketing_cost, users_reached, downloads_or_accesses, avg_bounce_rate,
        cumulative_feedback_from_customers
    FROM digital_pilot
),
g AS (
    SELECT platform, month_date, CAST(sum(users_reached) AS BIGINT) AS users_reached,
        CAST(sum(downloads_or_accesses) AS BIGINT) AS downloads_or_accesses, count(*) AS row_count,
        sum(avg_bounce_rate) AS bs, count(avg_bounce_rate) AS bc
    FROM pl WHERE month_date IS NOT NULL GROUP BY platform, month_date
)
SELECT platform, month_date, users_reached, downloads_or_accesses, row_count,
    CASE WHEN (users_reached) IS NULL OR (users_reached) = 0 OR (downloads_or_accesses) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((downloads_or_accesses) AS HUGEINT) < 0) <> (CAST((users_reached) AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((downloads_or_accesses) AS HUGEINT)) * 10000 + abs(CAST((users_reached) AS HUGEINT))) // (2 * abs(CAST((users_reached) AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) END AS conversion_rate,
    CASE WHEN (bc) IS NULL OR (bc) = 0 OR (bs) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((bs) * 100 AS HUGEINT) < 0) <> (CAST((bc) * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((bs) * 100 AS HUGEINT)) * 100 + abs(CAST((bc) * 100 AS HUGEINT))) // (2 * abs(CAST((bc) * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(7,2)) END AS avg_bounce_rate
FROM g
