"""Readers and writers for file trees, archives, CSV files and Parquet tables."""
