"""I/O for CSV, Parquet, paginated JSON endpoints and tables updated in batches."""
