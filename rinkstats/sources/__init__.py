"""Readers and writers: Parquet tables, the CSV dialect, fetched pages."""
