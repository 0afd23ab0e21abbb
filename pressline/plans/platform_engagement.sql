SELECT platform, engagement_metric_2021,
    CAST(rank() OVER (ORDER BY engagement_metric_2021) AS INTEGER) AS engagement_rank_asc
FROM (
    SELECT platform, CAST(sum(users_reached) AS BIGINT) AS engagement_metric_2021 FROM digital_pilot
    WHERE launch_month BETWEEN '2021-01-01' AND '2021-12-31' GROUP BY platform
) ORDER BY engagement_rank_asc, platform
