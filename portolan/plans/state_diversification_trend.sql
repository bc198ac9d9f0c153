-- state_diversification_trend: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
),
prod AS (
  SELECT product_code, any_value(hs6_code) AS hs6_code
  FROM (SELECT DISTINCT product_code, product_name, hs6_code, factor_code, unit_code FROM product_codes)
  GROUP BY product_code HAVING count(*) = 1
),
lookup AS (
  SELECT p.product_code, h.hs4_code, h.hs2_code, h.section_code
  FROM prod p LEFT JOIN hs_codes h ON h.hs6_code = p.hs6_code
),
enr AS (SELECT c.*, k.hs4_code, k.hs2_code, k.section_code FROM cur c LEFT JOIN lookup k USING (product_code)),
x AS (SELECT year, state_code, hs4_code, sum(fob) AS fob FROM enr
      WHERE flow = 'exp' AND year IS NOT NULL AND state_code IS NOT NULL AND hs4_code IS NOT NULL
      GROUP BY ALL HAVING sum(fob) IS NOT NULL),
xs AS (SELECT year, state_code, sum(fob) AS xs FROM x GROUP BY ALL),
xp AS (SELECT year, hs4_code, sum(fob) AS xp FROM x GROUP BY ALL),
xt AS (SELECT year, sum(fob) AS xt FROM x GROUP BY ALL),
rca AS (SELECT year, state_code, hs4_code, fob, (fob / xs) / (xp / xt) >= 1 AS advantaged
        FROM x JOIN xs USING (year, state_code) JOIN xp USING (year, hs4_code) JOIN xt USING (year)
        WHERE fob > 0 AND xs > 0 AND xp > 0 AND xt > 0),
per AS (SELECT state_code, year, count(*) AS headings_exported,
               count(*) FILTER (WHERE advantaged) AS headings_advantaged, sum(fob) AS export_fob
        FROM rca GROUP BY ALL)
SELECT state_code, year, headings_exported, headings_advantaged,
       headings_advantaged / headings_exported AS advantaged_share, export_fob,
       CASE WHEN lag(year) OVER w = year - 1 THEN headings_advantaged - lag(headings_advantaged) OVER w END
         AS advantaged_change
FROM per WINDOW w AS (PARTITION BY state_code ORDER BY year)
