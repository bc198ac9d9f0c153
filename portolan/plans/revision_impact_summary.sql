-- revision_impact_summary: DuckDB statement of the same result over the stored tables.
WITH both_grains AS (
  SELECT 'product' AS grain, source_file, release_at, flow, year, month, fob, kg FROM trade_lines
  UNION ALL
  SELECT 'municipality', source_file, release_at, flow, year, month, fob, kg FROM municipal_lines
),
rel AS (
  SELECT grain, source_file, release_at,
         row_number() OVER (PARTITION BY grain, source_file ORDER BY release_at DESC) AS r
  FROM (SELECT DISTINCT grain, source_file, release_at FROM both_grains)
),
two AS (SELECT grain, source_file FROM rel WHERE r <= 2 GROUP BY ALL HAVING count(*) = 2),
lp AS (
  SELECT b.*, CASE WHEN rel.r = 1 THEN 'curr' ELSE 'prev' END AS which
  FROM both_grains b JOIN rel USING (grain, source_file, release_at) JOIN two USING (grain, source_file)
  WHERE rel.r <= 2
),
agg AS (
  SELECT grain, flow, year, month, count(DISTINCT source_file) AS revised_files,
         count(*) FILTER (WHERE which = 'prev') AS rows_prev, count(*) FILTER (WHERE which = 'curr') AS rows_curr,
         coalesce(sum(fob) FILTER (WHERE which = 'prev'), 0) AS fob_prev,
         coalesce(sum(fob) FILTER (WHERE which = 'curr'), 0) AS fob_curr,
         coalesce(sum(kg) FILTER (WHERE which = 'prev'), 0) AS kg_prev,
         coalesce(sum(kg) FILTER (WHERE which = 'curr'), 0) AS kg_curr
  FROM lp GROUP BY ALL
)
SELECT grain, flow, year, month, revised_files, rows_prev, rows_curr, rows_curr - rows_prev AS rows_change,
       fob_prev, fob_curr, fob_curr - fob_prev AS fob_change,
       CASE WHEN fob_prev <> 0 THEN (fob_curr - fob_prev) * 100.0 / fob_prev END AS fob_change_pct,
       kg_prev, kg_curr, kg_curr - kg_prev AS kg_change
FROM agg
