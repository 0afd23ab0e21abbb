SELECT city_id, quarter, metric, value, count(*) AS row_count FROM (
    SELECT city_id, quarter, 'literacy_rate' AS metric, literacy_rate AS value FROM city_readiness
    UNION ALL SELECT city_id, quarter, 'smartphone_penetration', smartphone_penetration FROM city_readiness
    UNION ALL SELECT city_id, quarter, 'internet_penetration', internet_penetration FROM city_readiness
) WHERE value < 0 OR value > 100
GROUP BY city_id, quarter, metric, value
