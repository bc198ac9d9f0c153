"""End-to-end jobs taking ``(spark, folder)``. Each ``<job>.sql`` file here
states a job's default result in DuckDB SQL for testing."""
