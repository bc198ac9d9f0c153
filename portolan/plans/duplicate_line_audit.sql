-- duplicate_line_audit: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, g AS (SELECT source_file, fob, count(*) AS copies FROM cur GROUP BY source_file, flow, year, month, product_code, unit_code, country_code, state_code, mode_code, border_code, quantity, kg, fob, freight, insurance)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows, coalesce(sum((copies - 1) * fob), 0) AS repeated_fob
FROM g GROUP BY source_file
