WITH rd AS (
    SELECT city_id, quarter, CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 4, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 9, 4) AS INTEGER) END AS year, CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 2, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 7, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 1) AS INTEGER) END AS quarter_num,
           literacy_rate, smartphone_penetration, internet_penetration
    FROM city_readiness
),
g AS (
    SELECT city_id, year, quarter_num, CAST(sum(internet_penetration) * 100 AS HUGEINT) AS s, count(internet_penetration) AS c
    FROM rd WHERE year IS NOT NULL GROUP BY city_id, year, quarter_num
),
l AS (
    SELECT *, lag(year * 4 + quarter_num) OVER w AS pidx, lag(s) OVER w AS ps, lag(c) OVER w AS pc
    FROM g WINDOW w AS (PARTITION BY city_id ORDER BY year, quarter_num)
)
SELECT city_id, year, quarter_num, CASE WHEN (c * 100) IS NULL OR (c * 100) = 0 OR (s) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((s) AS HUGEINT) < 0) <> (CAST((c * 100) AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((s) AS HUGEINT)) * 10000 + abs(CAST((c * 100) AS HUGEINT))) // (2 * abs(CAST((c * 100) AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(9,4)) END AS internet_rate,
    CASE WHEN pidx = year * 4 + quarter_num - 1 AND c > 0 AND pc > 0 THEN CASE WHEN (c * pc * 100) IS NULL OR (c * pc * 100) = 0 OR (s * pc - ps * c) IS NULL THEN NULL ELSE CAST(CAST(CASE WHEN (CAST((s * pc - ps * c) AS HUGEINT) < 0) <> (CAST((c * pc * 100) AS HUGEINT) < 0) THEN -1 ELSE 1 END * ((2 * abs(CAST((s * pc - ps * c) AS HUGEINT)) * 1000 + abs(CAST((c * pc * 100) AS HUGEINT))) // (2 * abs(CAST((c * pc * 100) AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(9,3)) END END AS delta_internet_rate
FROM l
