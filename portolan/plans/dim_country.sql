-- dim_country: DuckDB statement of the same result over the stored tables.
SELECT c.country_code, c.country_iso3, c.country_name, b.bloc_name
FROM country_codes c
LEFT JOIN (SELECT country_code, bloc_name FROM country_blocs QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY line_no) = 1) b USING (country_code)
