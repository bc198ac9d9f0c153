-- trade_balance: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, m AS (
  SELECT year, month, count(*) FILTER (WHERE flow = 'exp') AS n_exp, count(*) FILTER (WHERE flow = 'imp') AS n_imp,
         coalesce(sum(fob) FILTER (WHERE flow = 'exp'), 0) AS s_exp, coalesce(sum(fob) FILTER (WHERE flow = 'imp'), 0) AS s_imp
  FROM cur GROUP BY year, month
), v AS (
  SELECT year, month,
         CASE WHEN n_exp > 0 THEN s_exp WHEN sum(n_exp) OVER () = 0 THEN 0 END AS exp,
         CASE WHEN n_imp > 0 THEN s_imp WHEN sum(n_imp) OVER () = 0 THEN 0 END AS imp
  FROM m
)
SELECT year, month, exp, imp, exp - imp AS balance FROM v ORDER BY year, month
