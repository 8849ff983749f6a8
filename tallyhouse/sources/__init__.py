"""Source tables: declared schemas and readers for files and Parquet tables."""
