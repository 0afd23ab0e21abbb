SELECT city_clean, count(DISTINCT city_id) AS city_count, count(DISTINCT city) AS spellings, min(city_id) AS min_city_id
FROM (SELECT city_id, city, array_to_string(list_transform(string_split(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS city_clean FROM city_dim)
GROUP BY city_clean HAVING count(DISTINCT city_id) >= 2
