-- dim_conform: DuckDB statement of the same result over the stored tables.
SELECT product_code, any_value(product_name) AS product_name, any_value(hs6_code) AS hs6_code,
       any_value(factor_code) AS factor_code, any_value(unit_code) AS unit_code
FROM (SELECT DISTINCT product_code, product_name, hs6_code, factor_code, unit_code FROM product_codes)
GROUP BY product_code HAVING count(*) = 1
