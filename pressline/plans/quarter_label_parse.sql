WITH b AS (SELECT quarter AS label, count(*) AS n FROM ad_bookings WHERE quarter IS NOT NULL GROUP BY quarter),
r AS (SELECT quarter AS label, count(*) AS n FROM city_readiness WHERE quarter IS NOT NULL GROUP BY quarter),
l AS (SELECT coalesce(b.label, r.label) AS label, coalesce(b.n, 0) AS booking_rows, coalesce(r.n, 0) AS readiness_rows
      FROM b FULL OUTER JOIN r ON b.label = r.label)
SELECT label, CASE WHEN regexp_matches(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), 4, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), 1, 4) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), 9, 4) AS INTEGER) END AS year,
    CASE WHEN regexp_matches(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), '^Q[1-4]-[0-9]{4}$') THEN CAST(substr(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), 2, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), '^[0-9]{4}-Q[1-4]$') THEN CAST(substr(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), 7, 1) AS INTEGER)
             WHEN regexp_matches(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), '^(1ST|2ND|3RD|4TH) QTR [0-9]{4}$') THEN CAST(substr(upper(regexp_replace(label, '^\s+|\s+$', '', 'g')), 1, 1) AS INTEGER) END AS quarter_num, booking_rows, readiness_rows
FROM l
