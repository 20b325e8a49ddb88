"""Rejoins export records whose text was split over several physical lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER = "group_id,topic_name,sentiment,text"

#: Line numbers that are searched together for the start of a record.
STRETCH = 4096


def starts_record(line: str | Column = "line") -> Column:
    """A record starts with its group id: ASCII digits and a comma."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike("^[0-9]+,")


def whole_records(lines: DataFrame) -> DataFrame:
    """One row per record: ``line_id`` and ``export_file`` of its first line, ``n_lines`` and ``line``.

    A record's lines are joined with single spaces. Empty lines, header lines
    and lines before a file's first record are left out. A file is worked on
    in stretches of line numbers, so that a large file is shared by many
    tasks; only the last record start of each stretch is carried on to the
    stretches after it.
    """
    at = F.struct("line_no", "line_id")
    rows = lines.select("export_file", "line_no", "line_id", "line", F.floor(F.col("line_no") / STRETCH).alias("stretch"), F.when(starts_record(), at).alias("begin"))
    last = lambda column, window: F.last(column, ignorenulls=True).over(window)
    ends = rows.groupBy("export_file", "stretch").agg(F.max("begin").alias("begin"))
    earlier = Window.partitionBy("export_file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("export_file", "stretch", last("begin", earlier).alias("carried"))
    here = Window.partitionBy("export_file", "stretch").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("begin", last("begin", here)).join(carried, ["export_file", "stretch"]).withColumn("begin", F.coalesce("begin", "carried"))
    used = found.filter((F.col("line") != "") & (F.ltrim("line", F.lit("﻿")) != HEADER) & F.col("begin").isNotNull())
    parts = used.groupBy("export_file", "begin").agg(F.array_sort(F.collect_list(F.struct("line_no", "line_id", "line"))).alias("parts"))
    return parts.select(F.col("begin.line_id").alias("line_id"), "export_file", F.size("parts").cast("long").alias("n_lines"), F.array_join("parts.line", " ").alias("line"))
