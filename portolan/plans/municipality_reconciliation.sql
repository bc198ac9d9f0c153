-- municipality_reconciliation: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
),
curm AS (
  SELECT t.* FROM municipal_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM municipal_lines GROUP BY source_file) l
    USING (source_file, release_at)
),
scan AS (SELECT trim(regexp_replace(file_name, '^\s+|\s+$', '', 'g'), '"') AS file_name, line_no,
       CAST(CAST(trim(regexp_replace(row_count, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS BIGINT) AS row_count,
       CAST(trim(regexp_replace(kg, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS kg,
       CAST(trim(regexp_replace(fob, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS fob,
       CAST(trim(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS quantity
FROM control_totals),
off AS (SELECT file_name, arg_min(struct_pack(row_count := row_count, kg := kg, fob := fob, quantity := quantity), line_no) AS o
        FROM scan GROUP BY file_name),
comp AS (SELECT source_file AS file_name, CAST(count(*) AS DOUBLE) AS row_count, sum(kg) AS kg, sum(fob) AS fob, true AS found FROM curm GROUP BY 1),
names AS (
  SELECT file_name FROM (SELECT file_name FROM off WHERE contains(file_name, '_MUN') UNION SELECT file_name FROM comp)
  WHERE regexp_extract(file_name, '^(?:EXP|IMP)_([0-9]+)', 1) IN ('2025', '2026')
),
j AS (SELECT n.file_name, o, c.* EXCLUDE (file_name) FROM names n LEFT JOIN off USING (file_name) LEFT JOIN comp c USING (file_name)),
both_sides AS (SELECT * FROM j WHERE o IS NOT NULL AND found),
m AS (
  SELECT file_name, 'row_count' AS metric, CAST(o.row_count AS DOUBLE) AS official, row_count AS computed FROM both_sides
  UNION ALL SELECT file_name, 'kg', o.kg, kg FROM both_sides
  UNION ALL SELECT file_name, 'fob', o.fob, fob FROM both_sides
),
checks AS (
  SELECT file_name, metric, official, computed, computed - official AS delta,
         CASE WHEN official = computed THEN 'exact'
              WHEN abs(official - computed) / greatest(abs(official), 1.0) < 1e-9 THEN 'within_tolerance' ELSE 'mismatch' END AS status
  FROM m
  UNION ALL SELECT file_name, NULL, NULL, NULL, NULL, CASE WHEN o IS NULL THEN 'no_official' ELSE 'no_computed' END
  FROM j WHERE o IS NULL OR found IS NULL
)
SELECT *, status IN ('exact', 'within_tolerance') AS ok FROM checks
