WITH rd AS (
    SELECT city_id, quarter, CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 4, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 9, 4) AS INTEGER) END AS year, CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 2, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 7, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 1) AS INTEGER) END AS quarter_num,
           literacy_rate, smartphone_penetration, internet_penetration
    FROM city_readiness
),
sc AS (
    SELECT city_id,
        CAST(sum(literacy_rate) * 100 AS HUGEINT) AS s0, count(literacy_rate) AS c0,
        CAST(sum(smartphone_penetration) * 100 AS HUGEINT) AS s1, count(smartphone_penetration) AS c1,
        CAST(sum(internet_penetration) * 100 AS HUGEINT) AS s2, count(internet_penetration) AS c2
    FROM rd WHERE year = 2021 GROUP BY city_id
),
rk AS (
    SELECT city_id, CASE WHEN ((300 * c0 * c1 * c2)) IS NULL OR ((300 * c0 * c1 * c2)) = 0 OR ((s0 * c1 * c2 + s1 * c0 * c2 + s2 * c0 * c1)) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST(((s0 * c1 * c2 + s1 * c0 * c2 + s2 * c0 * c1)) AS HUGEINT) < 0) <> (CAST(((300 * c0 * c1 * c2)) AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST(((s0 * c1 * c2 + s1 * c0 * c2 + s2 * c0 * c1)) AS HUGEINT)) * 1000 + abs(CAST(((300 * c0 * c1 * c2)) AS HUGEINT))) // (2 * abs(CAST(((300 * c0 * c1 * c2)) AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(8,3)) END AS score,
        rank() OVER (ORDER BY CASE WHEN ((300 * c0 * c1 * c2)) IS NULL OR ((300 * c0 * c1 * c2)) = 0 OR ((s0 * c1 * c2 + s1 * c0 * c2 + s2 * c0 * c1)) IS NULL THEN NULL ELSE CASE WHEN (CAST(((s0 * c1 * c2 + s1 * c0 * c2 + s2 * c0 * c1)) * 1 AS HUGEINT) < 0) <> (CAST(((300 * c0 * c1 * c2)) * 1 AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST(((s0 * c1 * c2 + s1 * c0 * c2 + s2 * c0 * c1)) * 1 AS HUGEINT)) * 1000000000000 + abs(CAST(((300 * c0 * c1 * c2)) * 1 AS HUGEINT))) // (2 * abs(CAST(((300 * c0 * c1 * c2)) * 1 AS HUGEINT)))) END DESC NULLS LAST) AS rnk
    FROM sc
)
SELECT c.city AS city_name, rk.score AS readiness_score_2021, CAST(rk.rnk AS INTEGER) AS readiness_rank_desc
FROM rk JOIN city_dim c ON c.city_id = rk.city_id
ORDER BY rk.rnk, c.city, c.city_id LIMIT 5
