-- growth_contributions: DuckDB statement of the same result over the stored tables.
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
, rec AS (SELECT * FROM enr WHERE year IN (2025, 2026)),
shared AS (SELECT flow, month FROM rec GROUP BY ALL HAVING count(DISTINCT year) = 2),
same AS (SELECT rec.* FROM rec JOIN shared USING (flow, month)),
base AS (SELECT flow, sum(fob) AS t FROM same WHERE year = 2025 GROUP BY flow HAVING sum(fob) <> 0),
d AS (
  SELECT flow, year, fob, 'country' AS dimension, country_code AS code, country_name AS name FROM same
  UNION ALL SELECT flow, year, fob, 'state' AS dimension, state_code AS code, state_name AS name FROM same
  UNION ALL SELECT flow, year, fob, 'section' AS dimension, section_code AS code, section_name AS name FROM same
  UNION ALL SELECT flow, year, fob, 'hs4' AS dimension, hs4_code AS code, hs4_name AS name FROM same
  UNION ALL SELECT flow, year, fob, 'border' AS dimension, border_code AS code, border_name AS name FROM same
),
s AS (
  SELECT flow, dimension, code, coalesce(sum(fob) FILTER (year = 2025), 0) AS fob_from, coalesce(sum(fob) FILTER (year = 2026), 0) AS fob_to
  FROM d GROUP BY ALL
)
SELECT flow, dimension, code, fob_from, fob_to, (fob_to - fob_from) / t * 100 AS contribution FROM s JOIN base USING (flow)
