-- orphan_code_audit: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, codes AS (
  SELECT 'product' AS dimension, product_code AS code, fob FROM cur
  UNION ALL SELECT 'country', country_code, fob FROM cur
  UNION ALL SELECT 'state', state_code, fob FROM cur
  UNION ALL SELECT 'mode', mode_code, fob FROM cur
  UNION ALL SELECT 'unit', unit_code, fob FROM cur
  UNION ALL SELECT 'border', border_code, fob FROM cur
), known AS (
  SELECT 'product' AS dimension, product_code AS code FROM product_codes
  UNION SELECT 'country', country_code FROM country_codes
  UNION SELECT 'state', state_code FROM state_codes
  UNION SELECT list_name, code FROM code_lists WHERE list_name IN ('mode', 'unit')
  UNION SELECT 'border', border_code FROM border_posts
)
SELECT dimension, code, count(*) AS rows, sum(fob) AS fob
FROM codes WHERE code IS NOT NULL AND (dimension, code) NOT IN (SELECT (dimension, code) FROM known)
GROUP BY dimension, code
