-- border_diversion: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, rec AS (
  SELECT * FROM cur WHERE year IN (2025, 2026) AND kg > 0
    AND product_code IS NOT NULL AND country_code IS NOT NULL AND border_code IS NOT NULL
),
shared AS (SELECT flow, month FROM rec GROUP BY ALL HAVING count(DISTINCT year) = 2),
post AS (
  SELECT flow, product_code, country_code, border_code, coalesce(sum(kg) FILTER (year = 2025), 0) AS k0,
         coalesce(sum(kg) FILTER (year = 2026), 0) AS k1
  FROM rec JOIN shared USING (flow, month) GROUP BY ALL
),
total AS (SELECT flow, product_code, country_code, sum(k0) AS t0, sum(k1) AS t1 FROM post GROUP BY ALL HAVING sum(k0) > 0 AND sum(k1) > 0),
change AS (SELECT *, k1 / t1 - k0 / t0 AS rise FROM post JOIN total USING (flow, product_code, country_code)),
gain AS (SELECT *, sum(rise) OVER (PARTITION BY flow, product_code, country_code) AS gained FROM change WHERE rise > 0)
SELECT l.flow, l.border_code AS from_border, g.border_code AS to_border, sum(-l.rise * g.rise / g.gained * l.t1) AS kg
FROM change l JOIN gain g USING (flow, product_code, country_code) WHERE l.rise < 0
GROUP BY ALL HAVING sum(-l.rise * g.rise / g.gained * l.t1) >= 0.001
