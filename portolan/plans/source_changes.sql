-- source_changes: DuckDB statement of the same result over the stored tables.
WITH s AS (
  SELECT file_name, file_group,
         CASE WHEN remote_last_modified IS NULL THEN 'missing'
              WHEN stored_last_modified IS NOT NULL AND stored_last_modified <> '' AND stored_last_modified = remote_last_modified THEN 'unchanged'
              ELSE 'to_load' END AS status
  FROM file_heads
)
SELECT file_name, file_group, status, count(*) OVER (PARTITION BY status) AS files_in_status FROM s
