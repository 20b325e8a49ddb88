"""Parquet tables of the project, read by name from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TWEET_FEED = "tweet_feed"
EXPORT_LINES = "export_lines"
LABELLED_LINES = "labelled_lines"
COUNT_LINES = "count_lines"
LOOKUP_REQUESTS = "lookup_requests"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))
