"""Readers of admission data: Parquet tables, CSV files and intake lines."""
