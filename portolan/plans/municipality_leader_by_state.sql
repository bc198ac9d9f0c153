-- municipality_leader_by_state: DuckDB statement of the same result over the stored tables.
WITH curm AS (
  SELECT t.* FROM municipal_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM municipal_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, per AS (SELECT state_code, flow, year, municipality_code, sum(fob) AS fob FROM curm GROUP BY ALL),
r AS (SELECT *, sum(fob) OVER (PARTITION BY state_code, flow, year) AS state_fob,
             row_number() OVER (PARTITION BY state_code, flow, year ORDER BY municipality_code IS NULL, fob DESC NULLS LAST, municipality_code) AS rn
      FROM per)
SELECT r.state_code, flow, year, r.municipality_code, mu.municipality_name, fob, state_fob,
       CASE WHEN state_fob <> 0 THEN fob / state_fob END AS share
FROM r LEFT JOIN municipality_codes mu USING (municipality_code) WHERE rn = 1 AND r.municipality_code IS NOT NULL
