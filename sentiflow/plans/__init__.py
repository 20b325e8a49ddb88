"""Whole jobs over a folder of parquet tables.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that also write files take an optional ``output_dir``.
"""
