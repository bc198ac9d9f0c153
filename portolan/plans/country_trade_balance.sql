-- country_trade_balance: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, s AS (
  SELECT country_code, year, month, coalesce(sum(fob) FILTER (WHERE flow = 'exp'), 0) AS exp,
         coalesce(sum(fob) FILTER (WHERE flow = 'imp'), 0) AS imp
  FROM cur GROUP BY ALL
)
SELECT country_code, year, month, exp, imp, exp - imp AS balance, exp + imp AS turnover FROM s
