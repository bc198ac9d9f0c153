-- yearly_totals: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
),
curm AS (
  SELECT t.* FROM municipal_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM municipal_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
SELECT flow || '_ncm' AS dataset, year, count(*) AS rows, sum(kg) AS kg, sum(fob) AS fob, sum(quantity) AS quantity
FROM cur GROUP BY 1, 2
UNION ALL
SELECT flow || '_mun', year, count(*), sum(kg), sum(fob), CAST(NULL AS DOUBLE) FROM curm GROUP BY 1, 2
