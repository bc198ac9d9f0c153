-- csv_export: DuckDB statement of the same result over the stored tables.
SELECT DISTINCT product_code, product_name FROM product_codes WHERE product_name IS NOT NULL
