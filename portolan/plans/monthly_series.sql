-- monthly_series: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
SELECT flow, year, month, coalesce(sum(fob), 0) AS fob, coalesce(sum(kg), 0) AS kg
FROM cur GROUP BY flow, year, month ORDER BY flow, year, month
