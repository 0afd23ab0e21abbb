SELECT 'edition_sales.city_id' AS source, city_id AS value, count(*) AS row_count FROM edition_sales
    WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL)
    GROUP BY city_id
UNION ALL
SELECT 'city_readiness.city_id' AS source, city_id AS value, count(*) AS row_count FROM city_readiness
    WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_dim WHERE city_id IS NOT NULL)
    GROUP BY city_id
UNION ALL
SELECT 'ad_bookings.ad_category' AS source, ad_category AS value, count(*) AS row_count FROM ad_bookings
    WHERE ad_category IS NOT NULL AND ad_category NOT IN (SELECT ad_category_id FROM ad_category_dim WHERE ad_category_id IS NOT NULL)
    GROUP BY ad_category
UNION ALL
SELECT 'digital_pilot.ad_category_id' AS source, ad_category_id AS value, count(*) AS row_count FROM digital_pilot
    WHERE ad_category_id IS NOT NULL AND ad_category_id NOT IN (SELECT ad_category_id FROM ad_category_dim WHERE ad_category_id IS NOT NULL)
    GROUP BY ad_category_id
UNION ALL
SELECT 'ad_bookings.edition_id' AS source, edition_id AS value, count(*) AS row_count FROM ad_bookings
    WHERE edition_id IS NOT NULL AND edition_id NOT IN (SELECT edition_id FROM edition_sales WHERE edition_id IS NOT NULL)
    GROUP BY edition_id
