-- dim_border_labels: DuckDB statement of the same result over the stored tables.
SELECT border_code, border_name, trim(regexp_replace(regexp_replace(border_name, '^\s*[0-9]+\s*-\s*', ''), '^(ALF - |IRF - |ALF/|IRF/)', '', 'i')) AS clean_name FROM border_posts
