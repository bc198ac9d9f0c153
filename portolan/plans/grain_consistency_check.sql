-- grain_consistency_check: DuckDB statement of the same result over the stored tables.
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
, u AS (
  SELECT flow, year, month, state_code, fob AS fp, CAST(NULL AS DOUBLE) AS fm FROM cur
  UNION ALL SELECT flow, year, month, state_code, NULL, fob FROM curm
), g AS (
  SELECT flow, year, month, state_code, coalesce(sum(fp), 0) AS fob_product, coalesce(sum(fm), 0) AS fob_municipal
  FROM u GROUP BY ALL
)
SELECT flow, year, month, state_code, fob_product, fob_municipal, fob_product - fob_municipal AS diff,
       CASE WHEN fob_product <> 0 THEN fob_municipal / fob_product END AS ratio FROM g
