-- late_row_audit: DuckDB statement of the same result over the stored tables.
WITH rel AS (
  SELECT source_file, release_at, row_number() OVER (PARTITION BY source_file ORDER BY release_at DESC) AS r
  FROM (SELECT DISTINCT source_file, release_at FROM trade_lines)
),
two AS (SELECT source_file FROM rel GROUP BY source_file HAVING count(*) >= 2),
lp AS (
  SELECT t.*, CASE WHEN rel.r = 1 THEN 'curr' ELSE 'prev' END AS which
  FROM trade_lines t JOIN rel USING (source_file, release_at) JOIN two USING (source_file) WHERE rel.r <= 2
)
, cov AS (SELECT source_file, max(year * 100 + month) AS covered FROM lp WHERE which = 'prev' GROUP BY 1),
cnt AS (
  SELECT source_file, flow, year, month, product_code, unit_code, country_code, state_code, mode_code, border_code, quantity, kg, fob, freight, insurance, count(*) FILTER (WHERE which = 'curr') AS c, count(*) FILTER (WHERE which = 'prev') AS p
  FROM lp GROUP BY ALL
),
agg AS (
  SELECT cnt.source_file, year, month, CAST(sum(greatest(c - p, 0)) AS BIGINT) AS late_rows,
         CAST(sum(greatest(p - c, 0)) AS BIGINT) AS withdrawn_rows
  FROM cnt JOIN cov USING (source_file) WHERE year * 100 + month <= covered GROUP BY 1, 2, 3
)
SELECT * FROM agg WHERE late_rows > 0 OR withdrawn_rows > 0
