-- row_validation_quarantine: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, r AS (
  SELECT source_file, line_no,
    CASE
      WHEN flow IS DISTINCT FROM (CASE WHEN source_file LIKE 'EXP\_%' ESCAPE '\' THEN 'exp' WHEN source_file LIKE 'IMP\_%' ESCAPE '\' THEN 'imp' END) THEN 'flow_file'
      WHEN year IS NOT NULL AND CAST(year AS VARCHAR) <> regexp_extract(source_file, '^(?:EXP|IMP)_([0-9]{4})', 1) THEN 'year_file'
      WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month_range'
      WHEN product_code IS NULL OR NOT regexp_full_match(product_code, '[0-9]{8}') THEN 'product_code_format'
      WHEN country_code IS NOT NULL AND NOT regexp_full_match(country_code, '[0-9]{3}') THEN 'country_code_format'
      WHEN kg < 0 OR fob < 0 OR quantity < 0 OR freight < 0 OR insurance < 0 THEN 'negative_measure'
    END AS reason
  FROM cur
)
SELECT source_file, line_no, reason FROM r WHERE reason IS NOT NULL
