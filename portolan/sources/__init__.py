"""Reading stored tables, landed CSV files and the landing folder; the
release store."""
