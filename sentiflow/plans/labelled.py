"""Jobs over cleaned labelled lines (``labelled_lines``): parsing and counting.

The count job is: drop headers, parse each line in whichever form it has,
tokenise, remove stop words, count per ``(label as spelled, word)``, and
rank in the fixed report order. Counting is the only hash shuffle; the
report order adds one range shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array
from sentiflow.operators import counts as C
from sentiflow.operators import records as R
from sentiflow.plans.sql import STOP_WORDS_SQL, java_trim_sql, words_sql
from sentiflow.sources.files import write_count_file, write_table
from sentiflow.sources.tables import LABELLED_LINES, read_table
from sentiflow.sources.workspace import fresh_output_dir


def _labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABELLED_LINES)


def labelled_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(sentiment, word, word_count)`` over labelled lines, labels as spelled."""
    return C.count_words(C.content_words(R.counting_records(lines.select(line), line)))


def labelled_word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Counts with their 1-based ``position`` in report order."""
    return C.report_order(labelled_counts(lines, line))


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled lines without header lines."""
    return R.drop_header_lines(_labelled_lines(spark, tables_dir)).select("line_id", "line")


def parse_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records ``line_id, sentiment, text`` of the polar labelled lines."""
    return R.parse_labelled(_labelled_lines(spark, tables_dir)).select("line_id", "sentiment", "text")


def sentiment_word_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word counts per label spelling in report order, with positions.

    Writes the headerless ``sentiment,word,count`` file in position order to
    ``<output_dir>/word_counts`` and the 20-row preview to
    ``<output_dir>/preview``; returns the full ranked table.
    """
    out = output_dir or fresh_output_dir(spark, "sentiment_word_counts")
    ranked = labelled_word_counts(_labelled_lines(spark, tables_dir))
    write_count_file(ranked, os.path.join(out, "word_counts"))
    write_table(ranked.filter(F.col("position") <= C.REPORT_PREVIEW_ROWS), os.path.join(out, "preview"))
    return ranked


def count_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 count rows in report order; fewer on small input."""
    return C.preview(labelled_counts(_labelled_lines(spark, tables_dir))).select(
        "sentiment", "word", "word_count", "position"
    )


def top_words_per_sentiment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each label spelling."""
    top = C.top_per_group(labelled_counts(_labelled_lines(spark, tables_dir)), ["sentiment"], k)
    return top.select("sentiment", "rank", "word", "word_count")


def merged_label_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with label spellings merged into lower-case labels.

    Lower-casing happens before the aggregate, so the merge costs nothing.
    """
    records = R.counting_records(_labelled_lines(spark, tables_dir).select("line"))
    records = records.withColumn("sentiment", F.lower("sentiment"))
    return C.count_words(C.content_words(records))


def labelled_line_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines the count job drops, with reason; also written as a quarantine table."""
    out = output_dir or fresh_output_dir(spark, "labelled_line_rejects")
    rejects = R.labelled_line_rejects(_labelled_lines(spark, tables_dir)).select(
        "line_id", "source_file", "line", "reason"
    )
    write_table(rejects, os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "rejects"))


def labelled_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled file: lines, records, drops by reason and words counted.

    Words are counted as array sizes per line, so the audit is one aggregate
    with no explode.
    """
    lines = _labelled_lines(spark, tables_dir).withColumn("reason", R.labelled_reject_reason("line"))
    n_words = F.when(F.col("reason").isNull(), F.size(content_word_array(R.record_text("line"))))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_records"),
        F.count(F.when(F.col("reason") == "blank", 1)).alias("n_blank"),
        F.count(F.when(F.col("reason") == "header", 1)).alias("n_header"),
        F.count(F.when(F.col("reason") == "unparsed", 1)).alias("n_unparsed"),
        F.coalesce(F.sum(n_words), F.lit(0)).cast("long").alias("n_words"),
    )


def records_sql(source: str) -> str:
    """Parsed records of a relation with a ``line`` column."""
    return f"""
SELECT *,
  regexp_extract(line, '{R.RECORD_PATTERN}', 1) AS sentiment,
  regexp_extract(line, '{R.RECORD_PATTERN}', 2) || regexp_extract(line, '{R.RECORD_PATTERN}', 3) AS text
FROM ({source}) WHERE regexp_matches(line, '{R.RECORD_PATTERN}')
"""


def labelled_counts_sql(source: str) -> str:
    """Word counts per label spelling of a relation with a ``line`` column."""
    return f"""
SELECT sentiment, word, count(*) AS word_count FROM (
  SELECT sentiment, unnest({words_sql('text')}) AS word FROM ({records_sql(source)}))
WHERE word NOT IN ({STOP_WORDS_SQL}) GROUP BY 1, 2
"""


RECORDS_SQL = records_sql("SELECT line_id, source_file, line FROM labelled_lines")

LABELLED_COUNTS_SQL = labelled_counts_sql("SELECT line FROM labelled_lines")

DROP_HEADER_LINES_SQL = f"SELECT line_id, line FROM labelled_lines WHERE NOT regexp_matches(line, '{R.HEADER_PATTERN}')"

PARSE_LABELLED_SQL = f"SELECT line_id, sentiment, text FROM ({RECORDS_SQL})"

SENTIMENT_WORD_COUNTS_SQL = f"""
SELECT sentiment, word, word_count,
  row_number() OVER (ORDER BY CASE lower(sentiment) WHEN 'positive' THEN 0 WHEN 'negative' THEN 1 ELSE 2 END,
                     sentiment COLLATE "C", word_count DESC, word COLLATE "C") AS position
FROM ({LABELLED_COUNTS_SQL})
"""

COUNT_PREVIEW_SQL = f"SELECT * FROM ({SENTIMENT_WORD_COUNTS_SQL}) WHERE position <= 20"

TOP_WORDS_PER_SENTIMENT_SQL = f"""
SELECT sentiment, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY word_count DESC, word COLLATE "C") AS rank
  FROM ({LABELLED_COUNTS_SQL})) WHERE rank <= 20
"""

MERGED_LABEL_WORD_COUNTS_SQL = f"""
SELECT lower(sentiment) AS sentiment, word, CAST(sum(word_count) AS BIGINT) AS word_count
FROM ({LABELLED_COUNTS_SQL}) GROUP BY 1, 2
"""

LABELLED_REASON_SQL = f"""
SELECT *, CASE WHEN {java_trim_sql('line')} = '' THEN 'blank'
               WHEN regexp_matches(line, '{R.HEADER_PATTERN}') THEN 'header'
               WHEN NOT regexp_matches(line, '{R.RECORD_PATTERN}') THEN 'unparsed' END AS reason
FROM labelled_lines
"""

LABELLED_LINE_REJECTS_SQL = f"""
SELECT line_id, source_file, line, reason FROM ({LABELLED_REASON_SQL}) WHERE reason IS NOT NULL
"""

LABELLED_FILE_AUDIT_SQL = f"""
WITH r AS ({LABELLED_REASON_SQL}),
     w AS (SELECT source_file, count(*) AS n_words FROM (
             SELECT source_file, unnest({words_sql('text')}) AS word FROM ({RECORDS_SQL}))
           WHERE word NOT IN ({STOP_WORDS_SQL}) GROUP BY 1)
SELECT r.source_file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_records,
  count(*) FILTER (WHERE reason = 'blank') AS n_blank, count(*) FILTER (WHERE reason = 'header') AS n_header,
  count(*) FILTER (WHERE reason = 'unparsed') AS n_unparsed, coalesce(any_value(w.n_words), 0) AS n_words
FROM r LEFT JOIN w USING (source_file) GROUP BY r.source_file
"""
