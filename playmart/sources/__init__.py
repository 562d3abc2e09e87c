"""Sources: Parquet tables, raw JSON log lines and song files, and the path manifest."""
