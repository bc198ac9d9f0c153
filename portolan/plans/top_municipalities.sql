-- top_municipalities: DuckDB statement of the same result over the stored tables.
WITH curm AS (
  SELECT t.* FROM municipal_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM municipal_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, per AS (
  SELECT c.municipality_code, any_value(mu.municipality_name) AS municipality_name, c.state_code,
         any_value(st.state_name) AS state_name, c.flow, sum(c.fob) AS fob, sum(c.kg) AS kg
  FROM curm c
  LEFT JOIN municipality_codes mu ON mu.municipality_code = c.municipality_code
  LEFT JOIN state_codes st ON st.state_code = c.state_code
  WHERE c.municipality_code IS NOT NULL GROUP BY c.municipality_code, c.state_code, c.flow
), tot AS (
  SELECT municipality_code, sum(fob) AS total_fob FROM per GROUP BY 1
  ORDER BY total_fob DESC NULLS LAST, municipality_code LIMIT 15
)
SELECT per.municipality_code, coalesce(per.municipality_name, per.municipality_code) AS municipality_name,
       per.state_code, per.state_name, per.flow, per.fob, per.kg, tot.total_fob
FROM per JOIN tot USING (municipality_code) ORDER BY total_fob DESC, municipality_code, flow
