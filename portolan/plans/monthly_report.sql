-- monthly_report: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, m AS (SELECT flow, year, month, coalesce(sum(fob), 0) AS fob, coalesce(sum(kg), 0) AS kg FROM cur WHERE month BETWEEN 1 AND 12 GROUP BY ALL),
n AS (SELECT *, ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month] AS month_name FROM m)
SELECT flow, year, month, month_name, upper(flow) || ' ' || CAST(year AS VARCHAR) AS series,
       lower(month_name) || ' ' || CAST(year AS VARCHAR) AS period, fob, kg FROM n ORDER BY flow, year, month
