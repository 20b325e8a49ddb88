"""Incremental word counts: merge the feed one ingest day at a time.

The persisted state lives in one folder:

- ``contrib/day=<d>/attempt=<id>``: the day's latest delivery of each of its
  posts and the delivery it replaced, so a later re-delivery can retract
  exactly what was added;
- ``counts/day=<d>/attempt=<id>``: the whole count table after merging day
  ``d``, keyed by ``(sentiment, word)``;
- ``commits/``: one row ``(day, attempt)`` per merged day, written last.

A day counts as merged only once its commit row exists, so a stop at any
point leaves the previous state intact: a rerun skips merged days, resumes
from the first unmerged one and never reads a half-written attempt. Nothing
is deleted; every attempt writes new folders.

Merging day ``d``: take the day's latest delivery per post, find the
previously counted delivery of the same posts, and add the difference of
their word counts to the previous table (a union and one aggregate on the
key). Rows whose count falls to zero are dropped.

A run over several unmerged days finds the replaced deliveries of all of them
in one pass, so that earlier days are not searched again for each day. The
counts are then merged and committed day by day.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sentiflow.operators import counts as C
from sentiflow.operators import feed as FD
from sentiflow.plans.sql import POLAR_WORDS_SQL
from sentiflow.sources.tables import TWEET_FEED, read_table
from sentiflow.sources.workspace import fresh_output_dir

COUNT_KEYS = ("sentiment", "word")
CONTRIB_COLUMNS = ("tweet_id", "ingested_at", "sentiment", "text")


CONTRIB_SCHEMA = (
    "tweet_id bigint, ingested_at timestamp, sentiment string, text string, prev_sentiment string, prev_text string"
)
COUNTS_SCHEMA = "sentiment string, word string, word_count bigint"
COMMITS_SCHEMA = "day date, attempt string"
_DAY_US = 86_400_000_000


def _day_start(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * _DAY_US


def day_range(day: dt.date, ts: str = "ingested_at"):
    """``ts`` within the UTC day, as a range the parquet scan can push down."""
    start = _day_start(day)
    c = F.col(ts)
    return (c >= F.timestamp_micros(F.lit(start))) & (c < F.timestamp_micros(F.lit(start + _DAY_US)))


class IncrementalCounts:
    """Persisted per-word counts over current posts, merged day by day."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.commits = self._read_commits()

    def _path(self, kind: str, day: dt.date, attempt: str) -> str:
        return os.path.join(self.state_dir, kind, f"day={day.isoformat()}", f"attempt={attempt}")

    def _read_commits(self) -> dict[dt.date, str]:
        try:
            rows = self.spark.read.schema(COMMITS_SCHEMA).parquet(os.path.join(self.state_dir, "commits")).collect()
        except AnalysisException:
            return {}
        return {r.day: r.attempt for r in rows}

    def merged_days(self) -> list[dt.date]:
        return sorted(self.commits)

    def _latest(self, kind: str, schema: str) -> DataFrame | None:
        if not self.commits:
            return None
        last = max(self.commits)
        return self.spark.read.schema(schema).parquet(self._path(kind, last, self.commits[last]))

    def counts(self) -> DataFrame:
        """The count table as of the last merged day."""
        table = self._latest("counts", COUNTS_SCHEMA)
        return table if table is not None else self.spark.createDataFrame([], COUNTS_SCHEMA)

    def deliveries_of(self, posts: DataFrame) -> DataFrame | None:
        """The latest merged delivery of each of ``posts`` that was merged before."""
        if not self.commits:
            return None
        paths = [self._path("contrib", day, attempt) for day, attempt in self.commits.items()]
        merged = self.spark.read.schema(CONTRIB_SCHEMA).parquet(*paths).select(*CONTRIB_COLUMNS)
        return FD.current_posts(merged.join(posts.select("tweet_id"), "tweet_id", "left_semi"))

    @staticmethod
    def _word_counts(posts: DataFrame) -> DataFrame:
        polar = FD.polar_posts(posts.select("tweet_id", "sentiment", "text"))
        return C.count_words(FD.post_words(polar, keep=("sentiment",)))

    def _contributions(self, deliveries: DataFrame, day: Column) -> DataFrame:
        """Each day's latest delivery per post with the one it replaces, from an earlier day or a merged one."""
        batch = deliveries.select(*CONTRIB_COLUMNS, day.alias("day"))
        merged = self.deliveries_of(batch)
        known = batch if merged is None else batch.unionByName(merged.withColumn("day", F.lit(None).cast("date")))
        latest = F.max_by(F.struct(*CONTRIB_COLUMNS[1:]), "ingested_at").alias("_row")
        versions = known.repartition("tweet_id").groupBy("tweet_id", "day").agg(latest)
        replaced = F.lag("_row").over(Window.partitionBy("tweet_id").orderBy("day"))
        return versions.withColumn("_prev", replaced).filter(F.col("day").isNotNull()).select(
            "tweet_id", "_row.*", F.col("_prev.sentiment").alias("prev_sentiment"), F.col("_prev.text").alias("prev_text"), "day"
        )

    def _check_order(self, day: dt.date) -> None:
        if self.commits and day < max(self.commits):
            raise ValueError(f"{day} comes before the last merged day, {max(self.commits)}")

    def merge(self, day: dt.date, deliveries: DataFrame) -> bool:
        """Merge one day's deliveries; returns False when already merged.

        Days must come in order: one before the last merged day raises a
        ValueError. Only the day's own posts are written, each with the
        delivery it replaces, and the count delta is read from that table.
        """
        if day in self.commits:
            return False
        self._check_order(day)
        attempt = uuid.uuid4().hex
        self._contributions(deliveries, F.lit(day)).drop("day").write.parquet(self._path("contrib", day, attempt))
        self._merge_counts(day, attempt)
        return True

    def merge_all(self, feed: DataFrame) -> None:
        """Merge every day of ``feed`` that is not merged yet, in order."""
        days = [day for day in ingest_days(feed) if day not in self.commits]
        if not days:
            return
        self._check_order(days[0])
        attempt = uuid.uuid4().hex
        pending = feed.filter(F.col("ingested_at") >= F.timestamp_micros(F.lit(_day_start(days[0]))))
        contrib = self._contributions(pending, FD.utc_day("ingested_at")).withColumn("attempt", F.lit(attempt))
        # The layout of _path, with as many files for a day as its size needs.
        contrib.hint("rebalance", "day").write.partitionBy("day", "attempt").mode("append").parquet(os.path.join(self.state_dir, "contrib"))
        for day in days:
            self._merge_counts(day, attempt)

    def _merge_counts(self, day: dt.date, attempt: str) -> None:
        """Add the count changes of the day's written contributions, then commit the day."""
        contrib_path = self._path("contrib", day, attempt)
        today = self.spark.read.schema(CONTRIB_SCHEMA).parquet(contrib_path)
        removed = today.filter(F.col("prev_text").isNotNull() | F.col("prev_sentiment").isNotNull()).select(
            "tweet_id", F.col("prev_sentiment").alias("sentiment"), F.col("prev_text").alias("text")
        )
        delta = self._word_counts(today).unionByName(
            self._word_counts(removed).withColumn("word_count", -F.col("word_count"))
        )
        merged = (
            self.counts()
            .unionByName(delta)
            .groupBy(*COUNT_KEYS)
            .agg(F.sum("word_count").cast("long").alias("word_count"))
            .filter(F.col("word_count") != 0)
        )
        merged.write.parquet(self._path("counts", day, attempt))
        commit = self.spark.createDataFrame([(day, attempt)], COMMITS_SCHEMA)
        commit.write.mode("append").parquet(os.path.join(self.state_dir, "commits"))
        self.commits[day] = attempt


def ingest_days(feed: DataFrame) -> list[dt.date]:
    """The distinct UTC ingest days, in order (one small row per day)."""
    days = feed.select(FD.utc_day("ingested_at").alias("day")).distinct().collect()
    return sorted(r.day for r in days)


def incremental_count_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the feed into a persisted count table one ingest day at a time.

    With an existing ``output_dir`` the run resumes from its first unmerged
    day. Returns the final table ``sentiment, word, word_count``.
    """
    state = IncrementalCounts(spark, output_dir or fresh_output_dir(spark, "incremental_count_merge"))
    state.merge_all(read_table(spark, tables_dir, TWEET_FEED))
    return state.counts()


INCREMENTAL_COUNT_MERGE_SQL = f"SELECT sentiment, word, count(*) AS word_count FROM ({POLAR_WORDS_SQL}) GROUP BY 1, 2"
