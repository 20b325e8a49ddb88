"""Readers and writers: parquet tables, physical line files, count files."""
