"""Line files and count files: the on-disk forms the jobs read and write.

Text is read as physical lines with ``spark.read.text`` (never the CSV reader,
whose quoting rules would change what a raw line means) and written back
unquoted with the text writer. Every writer replaces earlier output at its
path, as the jobs promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line: str = "line", with_file: str | None = None) -> DataFrame:
    """Physical UTF-8 lines of the files under ``path``, whatever the extension.

    With ``with_file`` set, the source file name is kept in that column.
    """
    df = spark.read.text(path).withColumnRenamed("value", line)
    if with_file:
        df = df.withColumn(with_file, F.element_at(F.split(F.input_file_name(), "/"), -1))
    return df


def write_lines(df: DataFrame, path: str, line: str = "line") -> None:
    """Write one column as unquoted text lines, replacing earlier output."""
    df.select(F.col(line).cast("string")).write.mode("overwrite").text(path)


def write_ordered_lines(df: DataFrame, path: str, line: str = "line", order: str = "position") -> None:
    """Write lines so that part-file name order, then line order, follows
    ``order``. The sort range-partitions the rows; no single task holds them."""
    df.sort(order).select(F.col(line).cast("string")).write.mode("overwrite").text(path)


def csv_field(c):
    """A field quoted CSV-style (doubled inner quotes) only when it holds a
    comma, a quote or a line break; other fields are left bare."""
    col = F.col(c) if isinstance(c, str) else c
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(col.rlike('[,"\r\n]'), quoted).otherwise(col)


def count_file_line(sentiment: str = "sentiment", word: str = "word", count: str = "word_count", quoted: bool = False):
    """``sentiment,word,count``; with ``quoted``, fields that need it are
    quoted so any word survives a CSV read, else no quoting or padding."""
    fields = [F.col(sentiment), F.col(word)]
    if quoted:
        fields = [csv_field(f) for f in fields]
    return F.concat_ws(",", *fields, F.col(count).cast("string"))


def write_count_file(ordered_counts: DataFrame, path: str, order: str = "position", quoted: bool = False) -> None:
    """Headerless count lines in report order, replacing earlier output."""
    write_ordered_lines(ordered_counts.withColumn("line", count_file_line(quoted=quoted)), path, "line", order)


def read_count_file(spark: SparkSession, path: str) -> DataFrame:
    """Count-file lines, to be validated with ``valid_count_rows``."""
    return read_lines(spark, path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result or quarantine table as parquet, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV export files as physical lines (``line``), never CSV-parsed."""
    return read_lines(spark, path)


def read_labelled_lines(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned labelled files, CSV or TXT form alike, as physical lines."""
    return read_lines(spark, path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """A headerless count file as typed rows ``sentiment, word, word_count``:
    each line a CSV record with quotes honoured, malformed records dropped."""
    from sentiflow.operators.polarity import valid_count_rows

    return valid_count_rows(read_lines(spark, path))


def write_cleaned(cleaned: DataFrame, path: str, line: str = "cleaned_line") -> None:
    """Write cleaned lines unquoted, replacing earlier output."""
    write_lines(cleaned, path, line)


def write_word_counts(ranked: DataFrame, path: str) -> None:
    """Write ranked counts as headerless ``sentiment,word,count`` lines in
    position order, replacing earlier output."""
    write_count_file(ranked, path)
