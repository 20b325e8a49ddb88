"""Jobs over word-count file lines (``count_lines``): polarity and lookups.

The polarity table has one row per word; it is built by one hash aggregate
with map-side combining, so a word repeated across many files costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import polarity as P
from sentiflow.plans.feed import shares_sql
from sentiflow.plans.sql import query_word_sql, unicode_strip_sql, words_sql
from sentiflow.operators.counts import report_order
from sentiflow.sources.files import write_count_file, write_table
from sentiflow.sources.tables import COUNT_LINES, LOOKUP_REQUESTS, read_table
from sentiflow.sources.workspace import fresh_output_dir

DEFAULT_LOOKUP_WORD = "best"


def _count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNT_LINES)


def valid_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalised rows of the valid count-file records."""
    return P.valid_count_rows(_count_lines(spark, tables_dir)).select("line_id", "sentiment", "word", "word_count")


def count_line_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count-file lines that fail validation, with reason.

    Writes the quarantine table to ``<output_dir>/quarantine`` and the valid
    rows beside it to ``<output_dir>/valid``.
    """
    out = output_dir or fresh_output_dir(spark, "count_line_quarantine")
    lines = _count_lines(spark, tables_dir)
    bad = P.count_line_quarantine(lines).select("line_id", "count_file", "line", "reason")
    write_table(bad, os.path.join(out, "quarantine"))
    write_table(P.valid_count_rows(lines), os.path.join(out, "valid"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def files_word_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: summed positive and negative counts and their shares."""
    return P.word_polarity(P.valid_count_rows(_count_lines(spark, tables_dir)))


def lookup_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup request answered from the count files' polarity table."""
    answers = P.lookup_words(read_table(spark, tables_dir, LOOKUP_REQUESTS), files_word_polarity(spark, tables_dir))
    return answers.select("request_id", "query_word", "found", *P.POLARITY_COLUMNS[1:3], *P.POLARITY_COLUMNS[4:])


def lookup_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For requests that are not found, the found words their text splits into.

    A lookup word is matched whole, so ``don't`` or a two-word phrase is
    never found although its words may be. Each such request is tokenised
    like the counted text (runs of a-z after lower-casing) and every token
    that is a word of the polarity table is returned with its split.
    """
    shares = files_word_polarity(spark, tables_dir)
    answers = P.lookup_words(read_table(spark, tables_dir, LOOKUP_REQUESTS), shares)
    return P.suggest_words(answers, shares)


def lookup_best(spark: SparkSession, tables_dir: str, word: str = DEFAULT_LOOKUP_WORD) -> DataFrame:
    """The polarity row of one word (default ``best``); no row if not found."""
    return P.lookup_word(files_word_polarity(spark, tables_dir), word)


def count_file_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge every count file into one canonical count file.

    Valid rows of polar labels only, labels and words normalised, repeated
    ``(sentiment, word)`` rows summed across and within files, zero sums
    dropped, ranked in report order and written as one headerless count file
    to ``<output_dir>/word_counts``. Its polarity equals ``word_polarity``
    over the original files.
    """
    out = output_dir or fresh_output_dir(spark, "count_file_merge")
    rows = P.valid_count_rows(_count_lines(spark, tables_dir)).filter(F.col("sentiment").isin("positive", "negative"))
    merged = (
        rows.groupBy("sentiment", "word")
        .agg(F.sum("word_count").cast("long").alias("word_count"))
        .filter(F.col("word_count") != 0)
    )
    ranked = report_order(merged)
    write_count_file(ranked, os.path.join(out, "word_counts"), quoted=True)
    return ranked


def count_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per count file: lines, valid and rejected rows, summed polar counts."""
    lines = P.with_count_fields(_count_lines(spark, tables_dir))
    valid = F.col("reason").isNull()
    lab = F.lower(P.unicode_strip(F.coalesce(F.col("_rec")["sentiment"], F.lit(""))))
    n = P.unicode_strip(F.col("_rec")["count_text"]).try_cast("bigint")
    return lines.groupBy("count_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count(F.when(~valid, 1)).alias("n_rejected"),
        F.coalesce(F.sum(F.when(valid & (lab == "positive"), n)), F.lit(0)).cast("long").alias("positive_total"),
        F.coalesce(F.sum(F.when(valid & (lab == "negative"), n)), F.lit(0)).cast("long").alias("negative_total"),
    )


def lookup_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per looked-up word: requests, first and last request, and the answer.

    Requests are aggregated per word before the join, so the polarity table
    meets one row per distinct word, not one per request.
    """
    requests = read_table(spark, tables_dir, LOOKUP_REQUESTS).withColumn("query_word", P.query_word("word"))
    demand = (
        requests.filter(F.col("query_word").isNotNull())
        .groupBy("query_word")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    answered = P.lookup_words(
        demand, files_word_polarity(spark, tables_dir), word="query_word", columns=("positive_pct",), split_heavy=False
    )
    return answered.select("query_word", "n_requests", "first_requested_at", "last_requested_at", "found", "positive_pct")


# A CSV record of exactly three fields, each either quoted (doubled quotes
# inside) or unquoted.
_FIELD = r'(?:"((?:[^"]|"")*)"|([^,"]*))'
COUNT_RECORD_SQL_PATTERN = rf"^{_FIELD},{_FIELD},{_FIELD}$"


def _field_sql(n: int) -> str:
    q, u = 2 * n - 1, 2 * n
    pat = COUNT_RECORD_SQL_PATTERN
    return (
        f"CASE WHEN regexp_extract(line, '{pat}', {q}) <> '' "
        f"THEN replace(regexp_extract(line, '{pat}', {q}), '\"\"', '\"') ELSE regexp_extract(line, '{pat}', {u}) END"
    )


COUNT_FIELDS_SQL = f"""
SELECT *, regexp_matches(line, '{COUNT_RECORD_SQL_PATTERN}') AS three_fields,
  {_field_sql(1)} AS f1, {_field_sql(2)} AS f2, {_field_sql(3)} AS f3
FROM count_lines
"""

COUNT_VALID_SQL = f"""
SELECT *, three_fields AND regexp_matches(f3, '^{P.STRIP_CLASS}*[+-]?[0-9]+{P.STRIP_CLASS}*$') AS valid
FROM ({COUNT_FIELDS_SQL})
"""

VALID_COUNT_ROWS_SQL = f"""
SELECT line_id, {query_word_sql('f1')} AS sentiment, {query_word_sql('f2')} AS word,
  CAST({unicode_strip_sql('f3')} AS BIGINT) AS word_count
FROM ({COUNT_VALID_SQL}) WHERE valid
"""

COUNT_LINE_QUARANTINE_SQL = f"""
SELECT line_id, count_file, line, CASE WHEN NOT three_fields THEN 'field_count' ELSE 'bad_count' END AS reason
FROM ({COUNT_VALID_SQL}) WHERE NOT valid
"""

FILES_PIVOT_SQL = f"""
SELECT word,
  CAST(sum(CASE WHEN sentiment = 'positive' THEN word_count ELSE 0 END) AS BIGINT) AS positive_count,
  CAST(sum(CASE WHEN sentiment = 'negative' THEN word_count ELSE 0 END) AS BIGINT) AS negative_count
FROM ({VALID_COUNT_ROWS_SQL}) GROUP BY word
"""

WORD_POLARITY_SQL = shares_sql(FILES_PIVOT_SQL)


def lookup_words_sql(polarity: str) -> str:
    return f"""
WITH r AS (SELECT request_id, {query_word_sql('word')} AS query_word FROM lookup_requests)
SELECT r.request_id, r.query_word, coalesce(s.word IS NOT NULL, false) AS found,
  s.positive_count, s.negative_count, s.positive_pct, s.negative_pct, s.positive_share, s.negative_share
FROM r LEFT JOIN ({polarity}) s ON r.query_word = s.word AND r.query_word <> ''
"""


LOOKUP_WORDS_SQL = lookup_words_sql(WORD_POLARITY_SQL)

LOOKUP_BEST_SQL = f"SELECT * FROM ({WORD_POLARITY_SQL}) WHERE word = 'best'"

COUNT_FILE_AUDIT_SQL = f"""
SELECT count_file, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
  count(*) FILTER (WHERE NOT valid) AS n_rejected,
  CAST(coalesce(sum(CASE WHEN valid AND {query_word_sql('f1')} = 'positive' THEN CAST({unicode_strip_sql('f3')} AS BIGINT) END), 0) AS BIGINT) AS positive_total,
  CAST(coalesce(sum(CASE WHEN valid AND {query_word_sql('f1')} = 'negative' THEN CAST({unicode_strip_sql('f3')} AS BIGINT) END), 0) AS BIGINT) AS negative_total
FROM ({COUNT_VALID_SQL}) GROUP BY count_file
"""

LOOKUP_DEMAND_SQL = f"""
WITH d AS (SELECT {query_word_sql('word')} AS query_word, count(*) AS n_requests,
             min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
           FROM lookup_requests WHERE word IS NOT NULL GROUP BY 1)
SELECT d.*, coalesce(s.word IS NOT NULL, false) AS found, s.positive_pct
FROM d LEFT JOIN ({WORD_POLARITY_SQL}) s ON d.query_word = s.word AND d.query_word <> ''
"""

COUNT_FILE_MERGE_SQL = f"""
SELECT sentiment, word, word_count,
  row_number() OVER (ORDER BY CASE sentiment WHEN 'positive' THEN 0 ELSE 1 END, word_count DESC, word COLLATE "C") AS position
FROM (SELECT sentiment, word, CAST(sum(word_count) AS BIGINT) AS word_count FROM ({VALID_COUNT_ROWS_SQL})
      WHERE sentiment IN ('positive', 'negative') GROUP BY 1, 2)
WHERE word_count <> 0
"""

LOOKUP_SUGGESTIONS_SQL = f"""
WITH missed AS (SELECT request_id, query_word FROM ({LOOKUP_WORDS_SQL}) WHERE NOT found AND query_word IS NOT NULL),
     t AS (SELECT request_id, query_word, unnest(w) AS token, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position
           FROM (SELECT request_id, query_word, {words_sql('query_word')} AS w FROM missed))
SELECT t.request_id, t.query_word, t.position, t.token, s.positive_count, s.negative_count, s.positive_pct
FROM t JOIN ({WORD_POLARITY_SQL}) s ON s.word = t.token
"""
