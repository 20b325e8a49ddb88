"""Tokenising, counting and ranking words per sentiment label.

Counting is a two-phase hash aggregate: each task pre-aggregates its own
``(sentiment, word)`` pairs before the shuffle, so a very frequent word costs
one row per task rather than one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import STOP_WORDS, java_trim, word_array
from sentiflow.sources.workspace import materialize

REPORT_PREVIEW_ROWS = 20


def tokenize(df: DataFrame, text: str = "text", word: str = "word", position: str | None = None) -> DataFrame:
    """One row per word occurrence, other columns passed through.

    With ``position`` set, the 0-based index of the word in its text is kept.
    Null or empty texts yield no rows.
    """
    words = word_array(text)
    rest = [c for c in df.columns if c != text]
    if position is None:
        return df.select(*rest, F.explode(words).alias(word))
    return df.select(*rest, F.posexplode(words).alias(position, word))


def remove_stop_words(df: DataFrame, word: str = "word", stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Drop occurrences of stop words; Catalyst turns the list into a hash set."""
    return df.filter(~F.col(word).isin(*stop_words))


def content_words(df: DataFrame, text: str = "text", word: str = "word", position: str | None = None) -> DataFrame:
    """Tokenise and remove stop words in one step."""
    return remove_stop_words(tokenize(df, text, word, position), word)


def count_words(df: DataFrame, keys: tuple[str, ...] = ("sentiment", "word"), out: str = "word_count") -> DataFrame:
    """Occurrences per key; every occurrence counts, repeated texts too."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def label_rank(sentiment: str | Column = "sentiment") -> Column:
    """0 for positive, 1 for negative, 2 for anything else (any case)."""
    lab = F.lower(java_trim(sentiment))
    return F.when(lab == "positive", 0).when(lab == "negative", 1).otherwise(2)


def report_order_columns(sentiment: str = "sentiment", word: str = "word", count: str = "word_count") -> list[Column]:
    """The fixed report order: positive before negative before other labels,
    then the label by bytes, then count descending, then the word by bytes."""
    return [label_rank(sentiment).asc(), F.col(sentiment).asc(), F.col(count).desc(), F.col(word).asc()]


def with_position(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Add the 1-based rank of each row under a strict total ``order``.

    A window without partitions would pull every row into one task. Instead
    the rows are range-partitioned and sorted, and each row records its
    partition and its index within it. That sorted table is written once
    below the session's checkpoint folder, so partition ids are fixed; a
    row's position is then the rows of all earlier partitions plus its
    index. Only one row per partition reaches the small offsets table, which
    is broadcast back.
    """
    sorted_rows = materialize(
        df.sort(*order).select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row_id")
        ),
        "ranked",
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_before") + local_index + 1)
        .drop("_part", "_row_id", "_before")
    )


def report_order(counts: DataFrame, out: str = "position") -> DataFrame:
    """Counts with their 1-based position in the fixed report order."""
    return with_position(counts, report_order_columns(), out)


def preview(counts: DataFrame, n: int = REPORT_PREVIEW_ROWS, out: str = "position") -> DataFrame:
    """The first ``n`` rows in report order (all if fewer), numbered 1..n.

    ``limit`` after ``sort`` plans as a map-side top-k, so only ``n`` rows per
    task are shuffled; the numbering then runs over at most ``n`` rows.
    """
    head = counts.sort(*report_order_columns()).limit(n)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*report_order_columns())).cast("long"))


def top_per_group(
    df: DataFrame,
    group: list[str],
    k: int,
    value: str = "word_count",
    tie: str = "word",
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the highest ``value`` per group, ties by ``tie``.

    ``row_number() <= k`` plans as a window group limit that is applied on
    each task before the shuffle, so a hot group sends at most ``k`` rows per
    task to its final ranking.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_words(counts: DataFrame, k: int = 20, group: tuple[str, ...] = ("sentiment",)) -> DataFrame:
    """The ``k`` most frequent words of each label, ties by word."""
    return top_per_group(counts, list(group), k)
