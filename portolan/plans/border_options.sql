-- border_options: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, codes AS (SELECT DISTINCT border_code FROM cur WHERE border_code IS NOT NULL),
named AS (
  SELECT c.border_code, CASE WHEN trim(regexp_replace(regexp_replace(b.border_name, '^\s*[0-9]+\s*-\s*', ''), '^(ALF - |IRF - |ALF/|IRF/)', '', 'i')) IS NULL OR trim(regexp_replace(regexp_replace(b.border_name, '^\s*[0-9]+\s*-\s*', ''), '^(ALF - |IRF - |ALF/|IRF/)', '', 'i')) = ''
                             THEN c.border_code ELSE trim(regexp_replace(regexp_replace(b.border_name, '^\s*[0-9]+\s*-\s*', ''), '^(ALF - |IRF - |ALF/|IRF/)', '', 'i')) END AS name
  FROM codes c LEFT JOIN border_posts b USING (border_code)
)
SELECT border_code, CASE WHEN count(*) OVER (PARTITION BY name) > 1 THEN name || ' (' || right(border_code, 4) || ')' ELSE name END AS label
FROM named
