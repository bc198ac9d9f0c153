-- year_to_date_comparison: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, l AS (SELECT max(year * 100 + month) AS p FROM cur WHERE flow = 'exp'),
b AS (SELECT CAST(p // 100 AS INTEGER) AS y, CAST(p % 100 AS INTEGER) AS m FROM l),
s AS (
  SELECT flow, m,
         coalesce(sum(fob) FILTER (WHERE year = y AND month BETWEEN 1 AND 12 AND month <= m), 0) AS fob_this,
         coalesce(sum(fob) FILTER (WHERE year = y - 1 AND month BETWEEN 1 AND 12 AND month <= m), 0) AS fob_last
  FROM cur, b GROUP BY flow, m
)
SELECT flow, m AS through_month, fob_this, fob_last,
       CASE WHEN fob_last <> 0 THEN (fob_this - fob_last) / fob_last * 100 END AS change_pct FROM s
