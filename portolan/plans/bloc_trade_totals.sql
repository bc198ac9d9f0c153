-- bloc_trade_totals: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, fb AS (SELECT c.country_code, b.bloc_name FROM country_codes c
         LEFT JOIN (SELECT country_code, bloc_name FROM country_blocs QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY line_no) = 1) b USING (country_code))
SELECT fb.bloc_name, cur.flow, cur.year, sum(cur.fob) AS fob, sum(cur.kg) AS kg, count(DISTINCT cur.country_code) AS countries
FROM cur LEFT JOIN fb USING (country_code) GROUP BY 1, 2, 3
