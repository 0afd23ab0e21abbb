SELECT city_id, city, state, tier,
    array_to_string(list_transform(string_split(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '), lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS city_clean,
    upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state_clean,
    CASE WHEN regexp_matches(tier, '^Tier [0-9]+$') THEN TRY_CAST(substr(tier, 6) AS INTEGER) END AS tier_num
FROM city_dim
WHERE city_id IS NOT NULL AND city_id IN (
    SELECT city_id FROM city_dim WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) = 1)
