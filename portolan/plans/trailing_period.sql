-- trailing_period: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, l AS (SELECT max(year * 100 + month) AS p FROM cur WHERE flow = 'exp'),
t AS (SELECT p, (p // 100) * 12 + p % 100 - 3 AS t FROM l),
b AS (SELECT p AS last_period, (t // 12) * 100 + t % 12 + 1 AS first_period FROM t)
SELECT flow, year, month, count(*) AS rows, sum(fob) AS fob
FROM cur, b WHERE year * 100 + month BETWEEN first_period AND last_period
GROUP BY flow, year, month
