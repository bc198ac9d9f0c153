-- yoy_like_for_like: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, ym AS (SELECT flow, year, month, coalesce(sum(fob), 0) AS fob FROM cur WHERE year IN (2025, 2026) GROUP BY ALL),
span AS (SELECT flow, min(year) AS y0, max(year) AS y1 FROM ym GROUP BY flow HAVING count(DISTINCT year) = 2),
pm AS (
  SELECT ym.flow, y0, y1, month, sum(fob) FILTER (WHERE year = y0) AS f0, sum(fob) FILTER (WHERE year = y1) AS f1
  FROM ym JOIN span USING (flow) GROUP BY ALL HAVING count(DISTINCT year) = 2
)
SELECT flow, CAST(y0 AS INTEGER) AS year_from, CAST(y1 AS INTEGER) AS year_to,
       list_sort(list(CAST(month AS INTEGER))) AS months, sum(f0) AS fob_from, sum(f1) AS fob_to,
       (sum(f1) - sum(f0)) / sum(f0) * 100 AS change_pct
FROM pm GROUP BY flow, y0, y1 HAVING sum(f0) <> 0
