"""Readers: Parquet tables, CSV files and folders, landing folders, JSON requests."""
