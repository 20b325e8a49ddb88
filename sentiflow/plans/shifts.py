"""When word use and sentiment change: bursts of words, periods of steady sentiment.

Reworded copies of a post would look like a change, so each group of them counts
once. Spark reduces the feed to one row per word or topic with a number for each
day; the spans are then found in Arrow batches, since they depend on a whole history.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array
from sentiflow.operators import feed as FD
from sentiflow.operators.changes import burst_days, steady_periods
from sentiflow.plans.feed import polar_current_posts

#: Cells of the table of words and days that a task fills at a time.
_CELLS = 1 << 20


def _one_post_per_group(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """``day``, ``sentiment`` and ``column`` of the polar current post with the least id of each group."""
    posts = polar_current_posts(spark, tables_dir, columns=("group_id", "posted_at", column)).where("posted_at is not null")
    posts = posts.select("group_id", "tweet_id", FD.utc_day("posted_at").alias("day"), "sentiment", column)
    return posts.groupBy("group_id").agg(F.min_by(F.struct("day", "sentiment", column), "tweet_id").alias("post")).select("post.*")


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of days on which a word is used about twice as often as usual, with its posts and the usual number of them.

    Words in half of all posts or more have no bursts.
    """
    posts = _one_post_per_group(spark, tables_dir, "text")
    daily = {row["day"].toordinal(): row["count"] for row in posts.groupBy("day").count().collect()}  # one row for each day
    origin, days = min(daily, default=1), max(daily, default=0) - min(daily, default=1) + 1
    n_posts = np.array([daily.get(origin + k, 0) for k in range(days)], dtype=np.int64)

    words = posts.select("day", F.explode(F.array_distinct(content_word_array("text"))).alias("word")).groupBy("word", "day").count()
    histories = words.groupBy("word").agg(F.sum("count").alias("uses"), F.collect_list(F.unix_date("day")).alias("days"), F.collect_list("count").alias("counts"))
    # A burst can't save more than log 2 for each use, so rarer words have none.
    histories = histories.where(F.col("uses") * math.log(2) > math.log(max(1, days))).select("word", "days", "counts")
    epoch = origin - 719_163  # the ordinal of 1970-01-01

    def bursts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _CELLS // max(1, days))
        for batch in (batch.slice(first, step) for batch in rows for first in range(0, batch.num_rows, step)):
            uses = np.zeros((batch.num_rows, days), dtype=np.int64)
            uses[np.repeat(np.arange(batch.num_rows), batch["days"].value_lengths().to_numpy()), batch["days"].flatten().to_numpy() - epoch] = batch["counts"].flatten().to_numpy()
            edges = np.diff(burst_days(uses, n_posts).astype(np.int8), axis=1, prepend=0, append=0)
            (word, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            sums, all_posts = np.cumsum(np.pad(uses, ((0, 0), (1, 0))), axis=1), np.concatenate([[0], np.cumsum(n_posts)])
            expected = sums[word, -1] / all_posts[-1] * (all_posts[end] - all_posts[first])
            dates = [pa.array((day + epoch).astype(np.int32), pa.int32()).cast(pa.date32()) for day in (first, end - 1)]
            yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(word)), *dates, pa.array(sums[word, end] - sums[word, first]), pa.array(expected)], ["word", "start_day", "end_day", "n_posts", "expected_posts"])

    return histories.mapInArrow(bursts, "word string, start_day date, end_day date, n_posts long, expected_posts double")


def _periods(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        found = []
        for topic, history in zip(batch["topic"].to_pylist(), batch["history"].to_pylist(), strict=True):
            n_posts, n_negative = (np.array([day[name] for day in history]) for name in ("n_posts", "n_negative"))
            for number, (first, last) in enumerate(steady_periods(n_posts - n_negative, n_negative), 1):
                posts, negative = int(n_posts[first : last + 1].sum()), int(n_negative[first : last + 1].sum())
                found.append((topic, number, history[first]["day"], history[last]["day"], posts, negative, negative / posts))
        names = ["topic", "period", "start_day", "end_day", "n_posts", "n_negative", "negative_share"]
        kinds = [pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.int64(), pa.float64()]
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)


def topic_sentiment_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's history cut into periods of steady negative share, so that a new period marks a lasting shift."""
    posts = _one_post_per_group(spark, tables_dir, "topic_name").withColumn("topic", FD.normalised_topic("topic_name"))
    daily = posts.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("sentiment") == "negative").alias("n_negative"))
    histories = daily.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("day", "n_posts", "n_negative"))).alias("history"))
    return histories.mapInArrow(_periods, "topic string, period int, start_day date, end_day date, n_posts long, n_negative long, negative_share double")
