"""Jobs over raw CSV export lines (``export_lines``): cleaning and its audits.

Cleaning is one narrow stage (scan, filter, project, write): no shuffle, so
it scales with the number of input splits. The chained jobs write every
intermediate result and read it back, so each step's output is a durable
file, as the original three-program pipeline had, and a lost executor
never forces recomputation of an earlier step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import cleaning as CL
from sentiflow.operators.polarity import valid_count_rows, word_polarity
from sentiflow.operators.whole_records import HEADER, whole_records
from sentiflow.plans.feed import shares_sql
from sentiflow.plans.labelled import labelled_counts_sql, labelled_word_counts
from sentiflow.sources.files import read_count_file, read_lines, write_count_file, write_lines, write_table
from sentiflow.sources.tables import EXPORT_LINES, read_table
from sentiflow.sources.workspace import fresh_output_dir, materialize

EXPORT_LINE_COLUMNS = ("line_id", "export_file", "line_no", "line")


def _export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def drop_marked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines holding neither ``Neutral`` nor ``Irrelevant`` anywhere."""
    return CL.drop_marked_lines(_export_lines(spark, tables_dir)).select("line_id", "line")


def flatten_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with quotes removed and quoted commas made spaces."""
    return CL.flatten_quotes(_export_lines(spark, tables_dir)).select("line_id", "flattened_line")


def strip_leading_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened lines of four or more fields, minus the first two fields."""
    flat = CL.flatten_quotes(_export_lines(spark, tables_dir))
    return CL.strip_leading_fields(flat).select("line_id", "labelled_line")


def cleaned_export_lines(lines: DataFrame) -> DataFrame:
    return CL.clean_lines(lines).select("line_id", "export_file", "cleaned_line")


def clean_corpus(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean raw export lines into ``label,text`` lines.

    The cleaned lines are written as unquoted text files to
    ``<output_dir>/cleaned`` (a fresh folder under the checkpoint root by
    default); the returned table keeps ``line_id`` and ``export_file``. Lines
    are cleaned once, and both are taken from the result.
    """
    out = output_dir or fresh_output_dir(spark, "clean_corpus")
    cleaned = materialize(cleaned_export_lines(_export_lines(spark, tables_dir)), "cleaned_lines")
    write_lines(cleaned, os.path.join(out, "cleaned"), "cleaned_line")
    return cleaned


def clean_whole_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean exports record by record instead of line by line.

    Texts with line breaks keep their later lines. The cleaned lines are also
    written as unquoted text files to ``<output_dir>/cleaned``.
    """
    out = output_dir or fresh_output_dir(spark, "clean_whole_records")
    records = CL.clean_lines(whole_records(_export_lines(spark, tables_dir)))
    cleaned = materialize(records.select("line_id", "export_file", "n_lines", "cleaned_line"), "whole_records")
    write_lines(cleaned, os.path.join(out, "cleaned"), "cleaned_line")
    return cleaned


def export_line_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw lines cleaning drops, with reason ``marker`` or ``short``.

    They are written to a quarantine table at ``<output_dir>/rejects``.
    """
    out = output_dir or fresh_output_dir(spark, "export_line_rejects")
    rejects = CL.export_line_rejects(_export_lines(spark, tables_dir)).select(
        "line_id", "export_file", "line_no", "line", "reason"
    )
    write_table(rejects, os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "rejects"))


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines read, kept, and dropped for each reason."""
    lines = _export_lines(spark, tables_dir).withColumn("reason", CL.clean_reject_reason("line"))
    return lines.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_kept"),
        F.count(F.when(F.col("reason") == "marker", 1)).alias("n_marker"),
        F.count(F.when(F.col("reason") == "short", 1)).alias("n_short"),
    )


def export_word_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean, then count words per label as spelled, without the polarity step.

    Writes the cleaned lines to ``<output_dir>/cleaned`` and the headerless
    count file in report order to ``<output_dir>/word_counts``; the counting
    step reads the cleaned files back.
    """
    out = output_dir or fresh_output_dir(spark, "export_word_counts")
    cleaned_path = os.path.join(out, "cleaned")
    write_lines(cleaned_export_lines(_export_lines(spark, tables_dir)), cleaned_path, "cleaned_line")
    counts = labelled_word_counts(read_lines(spark, cleaned_path))
    write_count_file(counts, os.path.join(out, "word_counts"))
    return counts.select("sentiment", "word", "word_count")


def raw_to_polarity(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole pipeline: clean, count, then per-word polarity.

    Each step reads the files the previous one wrote: ``cleaned`` (text),
    ``word_counts`` (headerless count lines in report order) and
    ``polarity`` (parquet), all under ``output_dir``.
    """
    out = output_dir or fresh_output_dir(spark, "raw_to_polarity")
    cleaned_path = os.path.join(out, "cleaned")
    counts_path = os.path.join(out, "word_counts")
    polarity_path = os.path.join(out, "polarity")
    write_lines(cleaned_export_lines(_export_lines(spark, tables_dir)), cleaned_path, "cleaned_line")
    write_count_file(labelled_word_counts(read_lines(spark, cleaned_path)), counts_path)
    write_table(word_polarity(valid_count_rows(read_count_file(spark, counts_path))), polarity_path)
    return spark.read.parquet(polarity_path)


MARKER_TEST_SQL = "(contains(line, 'Neutral') OR contains(line, 'Irrelevant'))"

FLATTENED_SQL = (
    "array_to_string(list_transform(string_split(line, '\"'), "
    "lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', ' ') ELSE s END), '')"
)

DROP_MARKED_LINES_SQL = f"SELECT line_id, line FROM export_lines WHERE NOT {MARKER_TEST_SQL}"

FLATTEN_QUOTES_SQL = f"SELECT line_id, {FLATTENED_SQL} AS flattened_line FROM export_lines"

STRIP_LEADING_FIELDS_SQL = f"""
SELECT line_id, array_to_string(string_split(flattened_line, ',')[3:], ',') AS labelled_line
FROM ({FLATTEN_QUOTES_SQL}) WHERE len(string_split(flattened_line, ',')) >= 4
"""

CLEAN_CORPUS_SQL = f"""
SELECT line_id, export_file, array_to_string(string_split(f, ',')[3:], ',') AS cleaned_line
FROM (SELECT line_id, export_file, {FLATTENED_SQL} AS f FROM export_lines WHERE NOT {MARKER_TEST_SQL})
WHERE len(string_split(f, ',')) >= 4
"""

CLEAN_WHOLE_RECORDS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY export_file ORDER BY line_no, line_id) AS n FROM export_lines),
  marked AS (SELECT *, max(CASE WHEN regexp_matches(line, '^[0-9]+,') THEN n END) OVER (PARTITION BY export_file ORDER BY n) AS record FROM numbered),
  joined AS (SELECT arg_min(line_id, n) AS line_id, export_file, count(*) AS n_lines, string_agg(line, ' ' ORDER BY n) AS line FROM marked
             WHERE record IS NOT NULL AND line <> '' AND ltrim(line, chr(65279)) <> '{HEADER}' GROUP BY export_file, record)
SELECT line_id, export_file, n_lines, array_to_string(string_split(f, ',')[3:], ',') AS cleaned_line
FROM (SELECT *, {FLATTENED_SQL} AS f FROM joined WHERE NOT {MARKER_TEST_SQL}) WHERE len(string_split(f, ',')) >= 4
"""

EXPORT_REASON_SQL = f"""
SELECT *, CASE WHEN {MARKER_TEST_SQL} THEN 'marker'
               WHEN len(string_split({FLATTENED_SQL}, ',')) < 4 THEN 'short' END AS reason
FROM export_lines
"""

EXPORT_LINE_REJECTS_SQL = f"""
SELECT line_id, export_file, line_no, line, reason FROM ({EXPORT_REASON_SQL}) WHERE reason IS NOT NULL
"""

EXPORT_FILE_AUDIT_SQL = f"""
SELECT export_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_kept,
  count(*) FILTER (WHERE reason = 'marker') AS n_marker, count(*) FILTER (WHERE reason = 'short') AS n_short
FROM ({EXPORT_REASON_SQL}) GROUP BY export_file
"""

EXPORT_WORD_COUNTS_SQL = labelled_counts_sql(f"SELECT cleaned_line AS line FROM ({CLEAN_CORPUS_SQL})")

RAW_TO_POLARITY_SQL = shares_sql(f"""
SELECT word,
  CAST(sum(CASE WHEN lower(sentiment) = 'positive' THEN word_count ELSE 0 END) AS BIGINT) AS positive_count,
  CAST(sum(CASE WHEN lower(sentiment) = 'negative' THEN word_count ELSE 0 END) AS BIGINT) AS negative_count
FROM ({EXPORT_WORD_COUNTS_SQL}) GROUP BY word
""")
