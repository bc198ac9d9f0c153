-- refresh_enriched: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, prod AS (
  SELECT product_code, any_value(product_name) AS product_name
  FROM (SELECT DISTINCT product_code, product_name, hs6_code, factor_code, unit_code FROM product_codes)
  GROUP BY product_code HAVING count(*) = 1
)
SELECT c.source_file, c.line_no, c.flow, c.year, c.month, c.product_code, p.product_name, c.country_code,
       co.country_name, c.border_code, b.border_name, c.kg, c.fob
FROM cur c LEFT JOIN prod p USING (product_code) LEFT JOIN country_codes co USING (country_code)
LEFT JOIN border_posts b USING (border_code)
