"""Data sources: Parquet tables, CSV files and message topics."""
