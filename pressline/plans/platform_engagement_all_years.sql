WITH pl AS (
    SELECT platform, launch_month,
        CASE WHEN regexp_matches(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-(0[1-9]|1[0-2]|[1-9])$')
             THEN make_date(CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 1, 4) AS INTEGER), CAST(substr(regexp_replace(launch_month, '^\s+|\s+$', '', 'g'), 6) AS INTEGER), 1) END AS month_date,
        ad_category_id, dev_cost, marketing_cost, users_reached, downloads_or_accesses, avg_bounce_rate,
        cumulative_feedback_from_customers
    FROM digital_pilot
)
SELECT year, platform, engagement_metric,
    CAST(rank() OVER (PARTITION BY year ORDER BY engagement_metric) AS INTEGER) AS engagement_rank_asc
FROM (
    SELECT CAST(year(month_date) AS INTEGER) AS year, platform, CAST(sum(users_reached) AS BIGINT) AS engagement_metric FROM pl
    WHERE month_date IS NOT NULL GROUP BY year(month_date), platform
)
