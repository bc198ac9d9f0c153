-- selection_profile: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
),
prod AS (
  SELECT product_code, any_value(product_name) AS product_name, any_value(hs6_code) AS hs6_code,
         any_value(factor_code) AS factor_code
  FROM (SELECT DISTINCT product_code, product_name, hs6_code, factor_code, unit_code FROM product_codes)
  GROUP BY product_code HAVING count(*) = 1
),
lookup AS (
  SELECT p.product_code, p.product_name, p.factor_code, h.hs4_code, h.hs4_name, h.hs2_code,
         h.section_code, h.section_name, f.name AS factor_name
  FROM prod p
  LEFT JOIN hs_codes h ON h.hs6_code = p.hs6_code
  LEFT JOIN (SELECT DISTINCT code, name FROM code_lists WHERE list_name = 'factor') f ON f.code = p.factor_code
),
enr AS (
  SELECT c.*, k.product_name, k.factor_code, k.factor_name, k.hs4_code, k.hs4_name, k.hs2_code,
         k.section_code, k.section_name, co.country_name, st.state_name, m.name AS mode_name,
         b.border_name,
         CASE WHEN c.flow = 'imp' THEN c.fob + c.freight + c.insurance END AS cif
  FROM cur c
  LEFT JOIN lookup k ON k.product_code = c.product_code
  LEFT JOIN country_codes co ON co.country_code = c.country_code
  LEFT JOIN state_codes st ON st.state_code = c.state_code
  LEFT JOIN (SELECT DISTINCT code, name FROM code_lists WHERE list_name = 'mode') m ON m.code = c.mode_code
  LEFT JOIN border_posts b ON b.border_code = c.border_code
)
, sel AS (SELECT * FROM enr WHERE year = 2026 AND mode_code = '07'),
total AS (SELECT flow, sum(fob) AS t FROM sel GROUP BY flow),
d AS (
  SELECT flow, fob, kg, 'country' AS dimension, country_code AS code, country_name AS name FROM sel
  UNION ALL SELECT flow, fob, kg, 'state' AS dimension, state_code AS code, state_name AS name FROM sel
  UNION ALL SELECT flow, fob, kg, 'section' AS dimension, section_code AS code, section_name AS name FROM sel
  UNION ALL SELECT flow, fob, kg, 'hs4' AS dimension, hs4_code AS code, hs4_name AS name FROM sel
  UNION ALL SELECT flow, fob, kg, 'mode' AS dimension, mode_code AS code, mode_name AS name FROM sel
  UNION ALL SELECT flow, fob, kg, 'factor' AS dimension, factor_code AS code, factor_name AS name FROM sel
  UNION ALL SELECT flow, fob, kg, 'product' AS dimension, product_code AS code, product_name AS name FROM sel
  UNION ALL SELECT flow, fob, kg, 'border' AS dimension, border_code AS code, border_name AS name FROM sel
),
named AS (SELECT dimension, code, coalesce(max(name), code) AS name FROM d GROUP BY dimension, code)
SELECT dimension, code, any_value(named.name) AS name, flow, coalesce(sum(fob), 0) AS fob, coalesce(sum(kg), 0) AS kg, count(*) AS rows,
       CASE WHEN any_value(t) <> 0 THEN coalesce(sum(fob), 0) / any_value(t) END AS share
FROM d JOIN named USING (dimension, code) JOIN total USING (flow) WHERE code IS NOT NULL GROUP BY dimension, code, flow
