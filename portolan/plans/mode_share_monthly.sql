-- mode_share_monthly: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, a AS (SELECT flow, year, month, mode_code, sum(fob) AS fob FROM cur GROUP BY ALL)
SELECT a.flow, a.year, a.month, a.mode_code, m.name AS mode_name, a.fob,
       CASE WHEN sum(a.fob) OVER (PARTITION BY a.flow, a.year, a.month) <> 0
            THEN a.fob / sum(a.fob) OVER (PARTITION BY a.flow, a.year, a.month) END AS share
FROM a LEFT JOIN (SELECT DISTINCT code, name FROM code_lists WHERE list_name = 'mode') m ON m.code = a.mode_code
