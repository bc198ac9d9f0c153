-- partner_concentration_hhi: DuckDB statement of the same result over the stored tables.
WITH cur AS (
  SELECT t.* FROM trade_lines t
  JOIN (SELECT source_file, max(release_at) AS release_at FROM trade_lines GROUP BY source_file) l
    USING (source_file, release_at)
)
, per AS (SELECT product_code, flow, year, country_code, sum(fob) AS cfob FROM cur GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_code, flow, year ORDER BY cfob DESC NULLS LAST, country_code NULLS LAST) AS rn FROM per),
g AS (SELECT product_code, flow, year, sum(cfob) AS fob, count(*) AS partners, sum(cfob * cfob) AS sq,
             any_value(country_code) FILTER (WHERE rn = 1) AS top_country, any_value(cfob) FILTER (WHERE rn = 1) AS top_fob
      FROM r GROUP BY ALL)
SELECT product_code, flow, year, fob, partners, CASE WHEN fob <> 0 THEN sq / (fob * fob) END AS hhi, top_country,
       CASE WHEN fob <> 0 THEN top_fob / fob END AS top_share FROM g
