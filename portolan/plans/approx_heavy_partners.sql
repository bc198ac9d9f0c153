-- approx_heavy_partners: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, g AS (SELECT flow, year, country_code, sum(fob) AS fob_estimate FROM cur WHERE country_code IS NOT NULL AND fob IS NOT NULL GROUP BY ALL)
SELECT flow, year, country_code, fob_estimate FROM g
QUALIFY fob_estimate / sum(fob_estimate) OVER (PARTITION BY flow, year) >= 0.01
