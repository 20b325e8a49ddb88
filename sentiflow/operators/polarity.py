"""Word-count file rows to per-word polarity, and word lookups against it.

A count-file line is one CSV record ``sentiment,word,count`` (double quotes
honoured). A record is valid when it has exactly three fields and the third is
an integer: optional surrounding white space, optional sign, ASCII digits.
Label and word are stripped of Unicode white space and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import STRIP_CLASS, two_decimals, unicode_strip, word_array
from sentiflow.operators.joins import join_salting_heavy_keys

COUNT_RECORD_SCHEMA = "sentiment string, word string, count_text string, _bad string"
COUNT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "_bad", "escape": '"', "mode": "PERMISSIVE"}
INTEGER_PATTERN = rf"^{STRIP_CLASS}*[+-]?[0-9]+{STRIP_CLASS}*\z"

POLARITY_COLUMNS = (
    "word",
    "positive_count",
    "negative_count",
    "total_count",
    "positive_pct",
    "negative_pct",
    "positive_share",
    "negative_share",
)


def _parsed_record(line: str) -> Column:
    return F.from_csv(F.col(line), COUNT_RECORD_SCHEMA, COUNT_RECORD_OPTIONS)


def with_count_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_rec`` (the CSV fields) and ``reason`` (null when valid).

    ``field_count`` when the record has not exactly three fields (a blank
    line has none), else ``bad_count`` when the third field is not an integer.
    """
    rec = F.col("_rec")
    reason = (
        F.when((F.col(line) == "") | rec["_bad"].isNotNull(), F.lit("field_count"))
        .when(~F.coalesce(rec["count_text"].rlike(INTEGER_PATTERN), F.lit(False)), F.lit("bad_count"))
        .when(unicode_strip(rec["count_text"]).try_cast("bigint").isNull(), F.lit("bad_count"))
    )
    return df.withColumn("_rec", _parsed_record(line)).withColumn("reason", reason)


def valid_count_rows(df: DataFrame, line: str = "line") -> DataFrame:
    """Typed rows ``sentiment, word, word_count`` of the valid records.

    Other columns pass through. Labels other than positive and negative are
    kept; negative counts are kept.
    """
    rec = F.col("_rec")
    rest = [c for c in df.columns if c != line]
    return (
        with_count_fields(df, line)
        .filter(F.col("reason").isNull())
        .select(
            *rest,
            F.lower(unicode_strip(F.coalesce(rec["sentiment"], F.lit("")))).alias("sentiment"),
            F.lower(unicode_strip(F.coalesce(rec["word"], F.lit("")))).alias("word"),
            unicode_strip(rec["count_text"]).try_cast("bigint").alias("word_count"),
        )
    )


def normalize_count_keys(df: DataFrame, keys: tuple[str, ...] = ("sentiment", "word")) -> DataFrame:
    """Strip Unicode white space from the key columns and lower-case them."""
    for k in keys:
        df = df.withColumn(k, F.lower(unicode_strip(k)))
    return df


def count_line_quarantine(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines ``valid_count_rows`` rejects, each with its reason."""
    return with_count_fields(df, line).filter(F.col("reason").isNotNull()).drop("_rec")


def pivot_polarity(counts: DataFrame, sentiment: str = "sentiment", word: str = "word", count: str = "word_count") -> DataFrame:
    """One row per word: summed positive and negative counts, zero-filled.

    Labels are compared lower-cased; rows with any other label add nothing
    but still create the word. A conditional sum keeps this a single hash
    aggregate with partial aggregation, rather than a pivot.
    """
    lab = F.lower(F.col(sentiment))
    return counts.groupBy(word).agg(
        F.coalesce(F.sum(F.when(lab == "positive", F.col(count)).otherwise(F.lit(0))), F.lit(0))
        .cast("long")
        .alias("positive_count"),
        F.coalesce(F.sum(F.when(lab == "negative", F.col(count)).otherwise(F.lit(0))), F.lit(0))
        .cast("long")
        .alias("negative_count"),
    )


def with_shares(pivot: DataFrame) -> DataFrame:
    """Add totals and shares to per-word counts; a zero total gets null shares.

    Shares are raw (not adjusted for class size): count / total * 100, the
    division done first, and rendered with two decimals half-to-even.
    """
    total = F.col("positive_count") + F.col("negative_count")
    pos = F.try_divide(F.col("positive_count").cast("double"), F.col("total_count")) * 100
    neg = F.try_divide(F.col("negative_count").cast("double"), F.col("total_count")) * 100
    return (
        pivot.withColumn("total_count", total)
        .withColumn("positive_pct", pos)
        .withColumn("negative_pct", neg)
        .withColumn("positive_share", two_decimals("positive_pct"))
        .withColumn("negative_share", two_decimals("negative_pct"))
    )


def polarity_share(pivot: DataFrame) -> DataFrame:
    """Totals and shares per word; words with a zero total are dropped."""
    return with_shares(pivot.filter((F.col("positive_count") + F.col("negative_count")) != 0))


def word_polarity(count_rows: DataFrame) -> DataFrame:
    """Valid count rows to the polarity table (pivot, then shares)."""
    return polarity_share(pivot_polarity(count_rows)).select(*POLARITY_COLUMNS)


def query_word(word: str | Column = "word") -> Column:
    """A lookup word as matched: Unicode-stripped and lower-cased, not tokenised."""
    return F.lower(unicode_strip(word))


def lookup_word(shares: DataFrame, word: str) -> DataFrame:
    """The polarity row of one word; zero rows when empty or not found.

    The filter is on the grouping key, so Catalyst pushes it below the
    aggregate and only that word's rows are shuffled.
    """
    key = F.lower(unicode_strip(F.lit(word)))
    return shares.filter((F.col("word") == key) & (key != ""))


def lookup_words(
    requests: DataFrame,
    shares: DataFrame,
    word: str = "word",
    columns: tuple[str, ...] = POLARITY_COLUMNS[1:],
    split_heavy: bool = True,
) -> DataFrame:
    """Answer every request row: ``query_word``, ``found`` and the polarity
    columns (null when not found). One row out per row in.

    A left join on the word. A few words take a large share of requests, so
    with ``split_heavy`` (batch input) those words are salted: their
    requests spread over several tasks, each with a copy of the word's row.
    """
    answers = shares.select(F.col("word").alias("_w"), *columns, F.lit(True).alias("found"))
    req = requests.withColumn("query_word", query_word(word))
    nonempty = F.col("query_word") != ""
    if split_heavy:
        joined = join_salting_heavy_keys(req, answers, "query_word", "left", small_key="_w", extra=nonempty)
        joined = joined.drop("_salt_s")
    else:
        joined = req.join(answers, (F.col("query_word") == F.col("_w")) & nonempty, "left")
    return joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False))).drop("_w")


def suggest_words(answers: DataFrame, shares: DataFrame) -> DataFrame:
    """For answered requests that were not found, the words of their text
    (tokenised like counted text) that ``shares`` holds, with position."""
    missed = answers.filter(~F.col("found") & F.col("query_word").isNotNull()).select("request_id", "query_word")
    tokens = missed.select("request_id", "query_word", F.posexplode(word_array("query_word")).alias("position", "token"))
    known = shares.select(F.col("word").alias("token"), "positive_count", "negative_count", "positive_pct")
    return tokens.join(known, "token").select(
        "request_id", "query_word", "position", "token", "positive_count", "negative_count", "positive_pct"
    )
