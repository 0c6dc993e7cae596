"""The jobs and reports. Each takes (spark, tables_dir, ...) and returns a DataFrame."""
