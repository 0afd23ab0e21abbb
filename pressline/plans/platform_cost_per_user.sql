WITH pl AS (
    SELECT platform, launch_month,
        CASE WHEN regexp_matches(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-(0[1-9]|1[0-2]|[1-9])$')
             THEN make_date(CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 1, 4) AS INTEGER), CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 6) AS INTEGER), 1) END AS month_date,
        ad_category_id, dev_cost, marketing_cost, users_reached, downloads_or_accesses, avg_bounce_rate,
        cumulative_feedback_from_customers
    FROM digital_pilot
),
g AS (
    SELECT platform, CAST(sum(dev_cost + marketing_cost) AS BIGINT) AS total_cost, CAST(sum(users_reached) AS BIGINT) AS users_reached
    FROM pl WHERE year(month_date) = 2021 GROUP BY platform
),
c AS (SELECT *, CASE WHEN (users_reached) IS NULL OR (users_reached) = 0 OR (total_cost) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((total_cost) AS HUGEINT) < 0) <> (CAST((users_reached) AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((total_cost) AS HUGEINT)) * 100 + abs(CAST((users_reached) AS HUGEINT))) // (2 * abs(CAST((users_reached) AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS cost_per_user FROM g)
SELECT platform, total_cost, users_reached, cost_per_user,
    CAST(rank() OVER (ORDER BY cost_per_user NULLS LAST) AS INTEGER) AS cost_rank FROM c
