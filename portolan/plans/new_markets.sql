-- new_markets: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, e AS (SELECT * FROM cur WHERE flow = 'exp' AND year IN (2025, 2026) AND product_code IS NOT NULL AND country_code IS NOT NULL),
g AS (SELECT product_code, country_code, sum(fob) FILTER (WHERE year = 2026) AS fob, count(*) FILTER (WHERE year = 2026) AS rows,
             CAST(min(month) FILTER (WHERE year = 2026) AS INTEGER) AS first_month, count(*) FILTER (WHERE year = 2025) AS base
      FROM e GROUP BY ALL)
SELECT product_code, country_code, fob, rows, first_month FROM g WHERE rows > 0 AND fob > 0 AND base = 0
