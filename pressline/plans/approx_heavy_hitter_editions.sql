WITH l AS (
    SELECT edition_id, CASE WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 4, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 1, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(quarter, '^\s+|\s+$', '', 'g')), 9, 4) AS INTEGER) END AS year FROM ad_bookings
),
c AS (SELECT year, edition_id, count(*) AS line_estimate FROM l WHERE year BETWEEN 2019 AND 2024 GROUP BY year, edition_id),
t AS (SELECT year, sum(line_estimate) AS n FROM c GROUP BY year)
SELECT c.year, c.edition_id, c.line_estimate FROM c JOIN t ON t.year = c.year WHERE c.line_estimate >= 0.01 * t.n
