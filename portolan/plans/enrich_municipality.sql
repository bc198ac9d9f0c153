-- enrich_municipality: DuckDB statement of the same result over the stored tables.
WITH curm AS (
  SELECT t.* FROM municipal_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM municipal_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
SELECT c.source_file, c.line_no, c.flow, c.year, c.month, c.hs4_code, c.country_code, co.country_name,
       c.state_code, st.state_name, c.municipality_code, mu.municipality_name, c.kg, c.fob
FROM curm c
LEFT JOIN municipality_codes mu ON mu.municipality_code = c.municipality_code
LEFT JOIN country_codes co ON co.country_code = c.country_code
LEFT JOIN state_codes st ON st.state_code = c.state_code
