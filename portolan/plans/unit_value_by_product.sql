-- unit_value_by_product: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, g AS (SELECT product_code, flow, year, month, sum(fob) AS fob, sum(kg) AS kg, count(*) AS rows FROM cur GROUP BY ALL)
SELECT *, CASE WHEN kg > 0 THEN fob / kg END AS unit_value FROM g
