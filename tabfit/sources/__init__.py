"""Readers: parquet tables, CSV files, and raw uploaded CSV lines."""
