"""Reading and writing tables: feed scans, bronze CSV landing, silver Parquet, catalog tables."""
