"""Time views of the feed: daily and weekly word use, arrivals, new words.

Days and windows are computed from epoch microseconds, so they are UTC
whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import word_array
from sentiflow.operators import counts as C
from sentiflow.operators import feed as FD
from sentiflow.plans.feed import feed_current_posts, polar_current_posts
from sentiflow.plans.sql import CURRENT_POSTS_SQL, POLAR_WORDS_SQL, label_sql, utc_day_sql
from sentiflow.sources.tables import TWEET_FEED, read_table

LATE_AFTER_SECONDS = 3600


def _dated_polar_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = polar_current_posts(spark, tables_dir, columns=("posted_at", "text")).filter(F.col("posted_at").isNotNull())
    return posts.withColumn("day", FD.utc_day("posted_at"))


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop word counts per UTC posting day, polar label and word."""
    words = FD.post_words(_dated_polar_posts(spark, tables_dir), keep=("day", "sentiment"))
    return C.count_words(words, keys=("day", "sentiment", "word"))


def daily_sentiment_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts per UTC posting day and normalised label."""
    posts = FD.with_label(feed_current_posts(spark, tables_dir, ("posted_at", "sentiment"))).filter(
        F.col("posted_at").isNotNull()
    )
    return posts.groupBy(FD.utc_day("posted_at").alias("day"), "label").agg(F.count(F.lit(1)).alias("n_posts"))


def weekly_word_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each word's count per polar label.

    After the weekly aggregate there is at most one row per week for each
    ``(sentiment, word)``, so the previous week comes from ``lag`` within
    that small partition rather than from a self-join.
    """
    weekly = (
        daily_word_counts(spark, tables_dir)
        .groupBy(FD.monday_of("day").alias("week_start"), "sentiment", "word")
        .agg(F.sum("word_count").cast("long").alias("word_count"))
    )
    w = Window.partitionBy("sentiment", "word").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_count = F.lag("word_count").over(w)
    return weekly.withColumn(
        "prev_count",
        F.when(prev_week == F.date_sub("week_start", 7), prev_count).otherwise(F.lit(0)).cast("long"),
    ).withColumn("change", F.col("word_count") - F.col("prev_count"))


def late_arrival_report(spark: SparkSession, tables_dir: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC ingest day: deliveries, late ones, ones without a time, max lag."""
    feed = read_table(spark, tables_dir, TWEET_FEED)
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    return feed.groupBy(FD.utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(lag_us > late_after * 1_000_000, 1)).alias("n_late"),
        F.count(F.when(F.col("posted_at").isNull(), 1)).alias("n_no_time"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def emerging_words(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per word: first day used in a polar post, and its use in that first week.

    Occurrences are first reduced to one row per ``(word, day)`` holding the
    occurrence and post counts, so the per-word window sees at most one row
    per day however hot the word is. Each post gives its distinct words a
    second time, to count posts: grouping by post would keep nearly every
    occurrence in a task's memory.
    """
    words = word_array("text")
    uses = F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(False).alias("post")))
    posts = F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), F.lit(True).alias("post")))
    counted = _dated_polar_posts(spark, tables_dir).select("day", F.inline(F.concat(uses, posts)))
    per_day = C.remove_stop_words(counted).groupBy("word", "day").agg(
        F.count_if(~F.col("post")).alias("_occ"), F.count_if("post").alias("_posts")
    )
    first = per_day.withColumn("first_day", F.min("day").over(Window.partitionBy("word")))
    in_week = first.filter(F.col("day") <= F.date_add("first_day", days - 1))
    return in_week.groupBy("word", "first_day").agg(
        F.sum("_occ").cast("long").alias("first_week_count"),
        F.sum("_posts").cast("long").alias("first_week_posts"),
    )


DATED_POLAR_WORDS_SQL = f"SELECT *, {utc_day_sql('posted_at')} AS day FROM ({POLAR_WORDS_SQL}) WHERE posted_at IS NOT NULL"

DAILY_WORD_COUNTS_SQL = f"SELECT day, sentiment, word, count(*) AS word_count FROM ({DATED_POLAR_WORDS_SQL}) GROUP BY 1, 2, 3"

DAILY_SENTIMENT_VOLUME_SQL = f"""
SELECT {utc_day_sql('posted_at')} AS day, {label_sql()} AS label, count(*) AS n_posts
FROM ({CURRENT_POSTS_SQL}) WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_WORD_TREND_SQL = f"""
WITH w AS (SELECT CAST(day - CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS DATE) AS week_start, sentiment, word,
             CAST(sum(word_count) AS BIGINT) AS word_count
           FROM ({DAILY_WORD_COUNTS_SQL}) GROUP BY 1, 2, 3)
SELECT a.week_start, a.sentiment, a.word, a.word_count, coalesce(b.word_count, 0) AS prev_count,
  a.word_count - coalesce(b.word_count, 0) AS change
FROM w a LEFT JOIN w b ON b.sentiment = a.sentiment AND b.word = a.word AND b.week_start = a.week_start - 7
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {utc_day_sql('ingested_at')} AS day, count(*) AS n_deliveries,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(posted_at) > 3600000000) AS n_late,
  count(*) FILTER (WHERE posted_at IS NULL) AS n_no_time,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(posted_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM tweet_feed GROUP BY 1
"""

EMERGING_WORDS_SQL = f"""
WITH d AS (SELECT * FROM ({DATED_POLAR_WORDS_SQL})),
     f AS (SELECT word, min(day) AS first_day FROM d GROUP BY word)
SELECT f.word, f.first_day, count(*) AS first_week_count, count(DISTINCT d.tweet_id) AS first_week_posts
FROM d JOIN f USING (word) WHERE d.day <= f.first_day + 6 GROUP BY f.word, f.first_day
"""
