"""Corrects live hourly word counts for late posts, edits and relabelling.

The hourly stream counts a post once, as first delivered, and leaves out posts
that arrive too late. This job compares its counts with those of the current
posts and brings the persisted table up to date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import counts as C
from sentiflow.operators import feed as FD
from sentiflow.plans.feed import polar_current_posts
from sentiflow.plans.sql import CURRENT_POSTS_SQL, FIRST_DELIVERIES_SQL, content_words_sql, label_sql
from sentiflow.sources.tables import TWEET_FEED, read_table
from sentiflow.sources.workspace import fresh_output_dir, materialize
from sentiflow.streaming.jobs import hourly_word_counts
from sentiflow.streaming.tables import UpsertTable

HOURLY_KEYS = ("window_start", "sentiment", "word")


def live_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the hourly stream holds once it has read the whole feed."""
    feed = read_table(spark, tables_dir, TWEET_FEED).select("tweet_id", "sentiment", "text", "posted_at", F.col("ingested_at"), F.col("ingested_at").alias("arrived_at"))
    first = FD.first_deliveries(feed, order="arrived_at")
    return hourly_word_counts(first).select(*HOURLY_KEYS, "word_count")


def final_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts over current posts, however late they came."""
    posts = polar_current_posts(spark, tables_dir, columns=("posted_at", "text")).filter(F.col("posted_at").isNotNull())
    posts = posts.withColumn("window_start", FD.utc_floor("posted_at", 3600))
    return C.count_words(FD.post_words(posts, keep=("window_start", "sentiment")), keys=HOURLY_KEYS)


def count_changes(live: DataFrame, final: DataFrame) -> DataFrame:
    """Keys whose counts differ, a missing count being 0; one shuffle for both sides."""
    none = F.lit(0).cast("long")
    both = live.select(*HOURLY_KEYS, F.col("word_count").alias("live_count"), none.alias("final_count")).unionByName(
        final.select(*HOURLY_KEYS, none.alias("live_count"), F.col("word_count").alias("final_count"))
    )
    totals = both.groupBy(*HOURLY_KEYS).agg(F.sum("live_count").alias("live_count"), F.sum("final_count").alias("final_count"))
    return totals.withColumn("change", F.col("final_count") - F.col("live_count")).filter("change != 0")


def hourly_count_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The corrections of this run, after they went into the table at ``<output_dir>/hourly_counts``.

    The table starts with the live counts. Another run over the same feed and
    folder finds nothing to correct and leaves the table as it is.
    """
    root = os.path.join(output_dir or fresh_output_dir(spark, "hourly_count_repair"), "hourly_counts")
    schema = "window_start timestamp, sentiment string, word string, word_count bigint"
    table = UpsertTable(spark, root, HOURLY_KEYS, schema, keep=F.col("word_count") != 0)
    if not table.tables.commits:
        table.upsert(live_hourly_counts(spark, tables_dir), 0)
    changes = materialize(count_changes(table.read(), final_hourly_counts(spark, tables_dir)), "hourly_changes")
    if not changes.isEmpty():
        table.upsert(changes.withColumn("word_count", F.col("final_count")), max(table.tables.commits) + 1)
    return changes


def _hourly_sql(posts: str, condition: str = "true") -> str:
    return f"""
SELECT window_start, sentiment, word, count(*) AS n FROM (
  SELECT to_timestamp(floor(epoch_us(posted_at) / 3600000000) * 3600) AS window_start, {label_sql()} AS sentiment,
    unnest({content_words_sql('text')}) AS word
  FROM ({posts}) WHERE {label_sql()} IN ('positive', 'negative') AND posted_at IS NOT NULL AND {condition})
GROUP BY 1, 2, 3
"""


HOURLY_COUNT_REPAIR_SQL = f"""
SELECT window_start, sentiment, word, coalesce(l.n, 0) AS live_count, coalesce(f.n, 0) AS final_count,
  coalesce(f.n, 0) - coalesce(l.n, 0) AS change
FROM ({_hourly_sql(FIRST_DELIVERIES_SQL, "epoch_us(ingested_at) - epoch_us(posted_at) <= 7200000000")}) l
FULL JOIN ({_hourly_sql(CURRENT_POSTS_SQL)}) f USING (window_start, sentiment, word)
WHERE coalesce(f.n, 0) <> coalesce(l.n, 0)
"""
