-- control_totals_scan: DuckDB statement of the same result over the stored tables.
SELECT trim(regexp_replace(file_name, '^\s+|\s+$', '', 'g'), '"') AS file_name, line_no,
       CAST(CAST(trim(regexp_replace(row_count, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS BIGINT) AS row_count,
       CAST(trim(regexp_replace(kg, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS kg,
       CAST(trim(regexp_replace(fob, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS fob,
       CAST(trim(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '"') AS DOUBLE) AS quantity
FROM control_totals
