-- balance_totals: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
SELECT exp_fob, imp_fob, exp_fob - imp_fob AS balance, exp_fob + imp_fob AS turnover,
       CASE WHEN exp_fob - imp_fob >= 0 THEN 'surplus' ELSE 'deficit' END AS position
FROM (SELECT coalesce(sum(CASE WHEN flow = 'exp' THEN fob END), 0) AS exp_fob,
             coalesce(sum(CASE WHEN flow = 'imp' THEN fob END), 0) AS imp_fob FROM cur)
