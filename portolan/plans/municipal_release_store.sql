-- municipal_release_store: DuckDB statement of the same result over the stored tables.
WITH curm AS (
  SELECT t.* FROM municipal_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM municipal_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
SELECT source_file, line_no, flow, year, month, hs4_code, country_code, state_code, municipality_code, kg, fob FROM curm
