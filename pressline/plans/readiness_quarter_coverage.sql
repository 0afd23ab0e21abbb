WITH rd AS (
    SELECT city_id, quarter, CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 4, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 9, 4) AS INTEGER) END AS year, CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 2, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 7, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 1) AS INTEGER) END AS quarter_num,
           literacy_rate, smartphone_penetration, internet_penetration
    FROM city_readiness
),
known AS (
    SELECT city_id, year * 4 + quarter_num - 1 AS q FROM rd
    WHERE city_id IN (SELECT city_id FROM city_dim)
),
per_city AS (
    SELECT city_id, min(q) AS first_q, max(q) AS last_q, count(DISTINCT q) AS quarters_reported,
        sum(CASE WHEN q IS NULL THEN 1 ELSE 0 END) AS unparsed_rows
    FROM known GROUP BY city_id
),
span AS (
    SELECT city_id, unnest(generate_series(first_q, last_q)) AS q FROM per_city WHERE first_q IS NOT NULL
),
gaps AS (
    SELECT s.city_id, count(*) AS n,
        list(CAST(s.q // 4 AS VARCHAR) || '-Q' || CAST(s.q % 4 + 1 AS VARCHAR) ORDER BY s.q) AS labels
    FROM span s
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.city_id = s.city_id AND k.q = s.q)
    GROUP BY s.city_id
)
SELECT p.city_id, c.city,
    CAST(p.first_q // 4 AS VARCHAR) || '-Q' || CAST(p.first_q % 4 + 1 AS VARCHAR) AS first_quarter,
    CAST(p.last_q // 4 AS VARCHAR) || '-Q' || CAST(p.last_q % 4 + 1 AS VARCHAR) AS last_quarter,
    CAST(p.quarters_reported AS BIGINT) AS quarters_reported,
    CAST(coalesce(g.n, 0) AS BIGINT) AS quarters_missing,
    coalesce(g.labels, CAST([] AS VARCHAR[])) AS missing_quarters,
    CAST(p.unparsed_rows AS BIGINT) AS unparsed_rows
FROM per_city p JOIN city_dim c ON c.city_id = p.city_id
LEFT JOIN gaps g ON g.city_id = p.city_id
