"""The post feed: resolving re-deliveries and deriving per-post words.

The feed holds one row per delivery. A post may be delivered again later
(same ``tweet_id``, later ``ingested_at``, maybe edited text) and some
deliveries repeat exactly. Rows equal in ``(tweet_id, ingested_at)`` are
copies, so "the latest delivery" is well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import java_trim, normalised_label
from sentiflow.operators.counts import content_words, tokenize

FEED_COLUMNS = ("tweet_id", "group_id", "topic_name", "sentiment", "text", "posted_at", "ingested_at")


def _latest_or_first(feed: DataFrame, latest: bool, key: str, order: str) -> DataFrame:
    others = [c for c in feed.columns if c != key]
    pick = F.max_by if latest else F.min_by
    row = pick(F.struct(*others), F.col(order))
    return feed.groupBy(key).agg(row.alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in others])


def current_posts(feed: DataFrame, key: str = "tweet_id", order: str = "ingested_at") -> DataFrame:
    """One row per post: its delivery with the greatest ``ingested_at``.

    A single aggregate keyed by post id (one shuffle, no sort of the whole
    feed); the result stays hash-partitioned by ``tweet_id``, which later
    per-post steps reuse without another shuffle.
    """
    return _latest_or_first(feed, True, key, order)


def first_deliveries(feed: DataFrame, key: str = "tweet_id", order: str = "ingested_at") -> DataFrame:
    """One row per post: its delivery with the least ``ingested_at``."""
    return _latest_or_first(feed, False, key, order)


def with_label(df: DataFrame, sentiment: str = "sentiment", out: str = "label") -> DataFrame:
    """Add the normalised label: Java-trimmed, lower-cased, null kept."""
    return df.withColumn(out, normalised_label(sentiment))


def keep_polar_posts(df: DataFrame, sentiment: str = "sentiment") -> DataFrame:
    """Rows whose normalised label is positive or negative, copied unchanged."""
    return df.filter(normalised_label(sentiment).isin("positive", "negative"))


def polar_posts(posts: DataFrame, spelled: bool = False) -> DataFrame:
    """Polar posts with ``sentiment`` replaced by its normalised value, or by
    the trimmed spelling when ``spelled`` is set."""
    lab = normalised_label("sentiment")
    value = java_trim("sentiment") if spelled else lab
    return posts.filter(lab.isin("positive", "negative")).withColumn("sentiment", value)


def normalised_topic(topic: str | Column = "topic_name") -> Column:
    """Topic trimmed Java-style and lower-cased; null stays null."""
    return F.lower(java_trim(topic))


def post_words(posts: DataFrame, keep: tuple[str, ...] = ("tweet_id",), position: str | None = None) -> DataFrame:
    """Non-stop word occurrences of posts, with the ``keep`` columns."""
    return content_words(posts.select(*keep, "text"), position=position)


def post_tokens(posts: DataFrame, keep: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """Every word occurrence with its 0-based position, stop words included."""
    return tokenize(posts.select(*keep, "text"), position="position")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / step) * step)


def monday_of(day: str | Column) -> Column:
    """The Monday of the ISO week holding a date (1970-01-01 was a Thursday)."""
    d = F.col(day) if isinstance(day, str) else day
    n = F.unix_date(d)
    return F.date_from_unix_date(n - F.pmod(n + 3, F.lit(7)))
