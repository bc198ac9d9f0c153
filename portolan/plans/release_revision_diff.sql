-- release_revision_diff: DuckDB statement of the same result over the stored tables.
WITH rel AS (
  SELECT source_file, release_at, row_number() OVER (PARTITION BY source_file ORDER BY release_at DESC) AS r
  FROM (SELECT DISTINCT source_file, release_at FROM trade_lines)
),
two AS (SELECT source_file FROM rel GROUP BY source_file HAVING count(*) >= 2),
lp AS (
  SELECT t.*, CASE WHEN rel.r = 1 THEN 'curr' ELSE 'prev' END AS which
  FROM trade_lines t JOIN rel USING (source_file, release_at) JOIN two USING (source_file) WHERE rel.r <= 2
)
SELECT source_file, year, month, count(*) FILTER (WHERE which = 'prev') AS rows_prev,
       count(*) FILTER (WHERE which = 'curr') AS rows_curr,
       coalesce(sum(fob) FILTER (WHERE which = 'prev'), 0) AS fob_prev,
       coalesce(sum(fob) FILTER (WHERE which = 'curr'), 0) AS fob_curr,
       coalesce(sum(fob) FILTER (WHERE which = 'curr'), 0) - coalesce(sum(fob) FILTER (WHERE which = 'prev'), 0) AS fob_change
FROM lp GROUP BY source_file, year, month
