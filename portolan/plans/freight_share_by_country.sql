-- freight_share_by_country: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, g AS (SELECT country_code, year, sum(fob) AS fob, sum(freight) AS freight, sum(insurance) AS insurance,
               sum(fob + freight + insurance) AS cif FROM cur WHERE flow = 'imp' GROUP BY ALL)
SELECT *, CASE WHEN fob <> 0 THEN freight / fob END AS freight_share FROM g
