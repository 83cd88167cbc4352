"""Table readers and writers: Parquet, CSV, paginated JSON APIs and SQL databases."""
