-- unit_value_index_by_section: DuckDB statement of the same result over the stored tables.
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
cells AS (SELECT flow, section_code, product_code, year, month, sum(fob) AS fob, sum(kg) AS kg FROM enr
          WHERE product_code IS NOT NULL AND section_code IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
          GROUP BY ALL),
base AS (SELECT flow, section_code, product_code, sum(fob) AS fob0, sum(kg) AS kg0 FROM cells
         WHERE year = 2025 GROUP BY ALL HAVING sum(fob) > 0 AND sum(kg) > 0),
base_total AS (SELECT flow, section_code, sum(fob0) AS base_fob FROM base GROUP BY ALL),
matched AS (SELECT flow, section_code, year, month, count(*) AS matched_products, sum(fob) AS matched_fob,
                   sum(fob / kg * kg0) AS pt_q0, sum(fob0) AS p0_q0, sum(fob0 / kg0 * kg) AS p0_qt
            FROM cells JOIN base USING (flow, section_code, product_code)
            WHERE kg > 0 AND fob IS NOT NULL GROUP BY ALL),
months AS (SELECT flow, section_code, year, month, count(*) AS products, sum(fob) AS fob FROM cells GROUP BY ALL)
SELECT flow, section_code, year, month, products, coalesce(matched_products, 0) AS matched_products,
       fob, coalesce(matched_fob, 0.0) AS matched_fob,
       100.0 * pt_q0 / p0_q0 AS unit_value_index,
       CASE WHEN base_fob IS NOT NULL THEN 100.0 * coalesce(p0_qt, 0.0) / (base_fob / 12.0) END AS volume_index
FROM months LEFT JOIN matched USING (flow, section_code, year, month) LEFT JOIN base_total USING (flow, section_code)
