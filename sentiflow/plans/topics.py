"""Per-topic views of the feed: word counts, top words, label mix, polarity.

One topic holds a large share of the posts. Every job here aggregates with
partial (map-side) aggregation first, and the top-k ranks with a window group
limit that also runs before the shuffle, so the hot topic never gathers its
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.operators import counts as C
from sentiflow.operators import feed as FD
from sentiflow.plans.feed import feed_current_posts, polar_current_posts
from sentiflow.plans.sql import CURRENT_POSTS_SQL, POLAR_POSTS_SQL, POLAR_WORDS_SQL, java_trim_sql, label_sql, utc_day_sql


def word_counts_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop word counts per normalised topic, polar label and word."""
    posts = polar_current_posts(spark, tables_dir, columns=("topic_name", "text")).withColumn(
        "topic", FD.normalised_topic("topic_name")
    )
    return C.count_words(FD.post_words(posts, keep=("topic", "sentiment")), keys=("topic", "sentiment", "word"))


def top_words_by_topic(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per topic and polar label."""
    top = C.top_per_group(word_counts_by_topic(spark, tables_dir), ["topic", "sentiment"], k)
    return top.select("topic", "sentiment", "rank", "word", "word_count")


def topic_sentiment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, current posts carrying each label; the parts sum to n_posts."""
    posts = FD.with_label(feed_current_posts(spark, tables_dir, ("topic_name", "sentiment"))).withColumn(
        "topic", FD.normalised_topic("topic_name")
    )
    lab = F.col("label")
    known = ("positive", "negative", "neutral", "irrelevant")
    return posts.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_posts"),
        *[F.count(F.when(lab == name, 1)).alias(f"n_{name}") for name in known],
        F.count(F.when(lab.isNull() | ~lab.isin(*known), 1)).alias("n_other"),
    )


def topic_emerging_words(spark: SparkSession, tables_dir: str, min_uses: int = 20) -> DataFrame:
    """Per topic and week, the words used more than in the week before, strongest rise first.

    Only words with ``min_uses`` occurrences in the topic take part. The first
    week of all posts has nothing to compare with and is left out.
    """
    posts = polar_current_posts(spark, tables_dir, columns=("topic_name", "text", "posted_at")).filter("posted_at is not null")
    posts = posts.withColumn("topic", FD.normalised_topic("topic_name")).withColumn("week_start", FD.monday_of(FD.utc_day("posted_at")))
    weekly = C.count_words(FD.post_words(posts, keep=("topic", "week_start")), keys=("topic", "word", "week_start"))
    word = Window.partitionBy("topic", "word")
    before = F.lag(F.struct("week_start", "word_count")).over(word.orderBy("week_start"))
    rising = (
        weekly.select("*", F.sum("word_count").over(word).alias("_uses"), before.alias("_before"))
        .filter(F.col("_uses") >= min_uses)
        .withColumn("prev_count", F.when(F.col("_before.week_start") == F.date_sub("week_start", 7), F.col("_before.word_count")).otherwise(0).cast("long"))
        .withColumn("change", F.col("word_count") - F.col("prev_count"))
        .filter("change > 0")
    )
    first = posts.agg(F.min("week_start").alias("_first"))
    rising = rising.join(F.broadcast(first), F.col("week_start") > F.col("_first"))
    rank = F.row_number().over(Window.partitionBy("topic", "week_start").orderBy(F.col("change").desc(), "word"))
    return rising.select("topic", "week_start", rank.alias("rank"), "word", "word_count", "prev_count", "change")


def topic_sentiment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and day, the negative share of posts against that of the seven days before."""
    posts = polar_current_posts(spark, tables_dir, columns=("topic_name", "posted_at")).filter("posted_at is not null")
    daily = posts.groupBy(FD.normalised_topic("topic_name").alias("topic"), FD.utc_day("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_negative")
    )
    before = Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    shares = daily.select(
        "*",
        (F.col("n_negative") / F.col("n_posts")).alias("negative_share"),
        F.coalesce(F.sum("n_posts").over(before), F.lit(0)).alias("prior_posts"),
        (F.sum("n_negative").over(before) / F.sum("n_posts").over(before)).alias("prior_share"),
    )
    return shares.withColumn("shift", F.col("negative_share") - F.col("prior_share"))


def topic_word_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative split of each word within each topic."""
    counts = word_counts_by_topic(spark, tables_dir)
    lab = F.col("sentiment")
    pivot = counts.groupBy("topic", "word").agg(
        F.sum(F.when(lab == "positive", F.col("word_count")).otherwise(0)).cast("long").alias("positive_count"),
        F.sum(F.when(lab == "negative", F.col("word_count")).otherwise(0)).cast("long").alias("negative_count"),
    )
    total = F.col("positive_count") + F.col("negative_count")
    return pivot.withColumn("total_count", total).withColumn(
        "positive_pct", F.col("positive_count").cast("double") / F.col("total_count") * 100
    )


WORD_COUNTS_BY_TOPIC_SQL = f"""
SELECT lower({java_trim_sql('topic_name')}) AS topic, sentiment, word, count(*) AS word_count
FROM ({POLAR_WORDS_SQL}) GROUP BY 1, 2, 3
"""

TOP_WORDS_BY_TOPIC_SQL = f"""
SELECT topic, sentiment, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, sentiment ORDER BY word_count DESC, word COLLATE "C") AS rank
  FROM ({WORD_COUNTS_BY_TOPIC_SQL})) WHERE rank <= 10
"""

TOPIC_SENTIMENT_MIX_SQL = f"""
SELECT lower({java_trim_sql('topic_name')}) AS topic, count(*) AS n_posts,
  count(*) FILTER (WHERE {label_sql()} = 'positive') AS n_positive,
  count(*) FILTER (WHERE {label_sql()} = 'negative') AS n_negative,
  count(*) FILTER (WHERE {label_sql()} = 'neutral') AS n_neutral,
  count(*) FILTER (WHERE {label_sql()} = 'irrelevant') AS n_irrelevant,
  count(*) FILTER (WHERE {label_sql()} IS NULL OR {label_sql()} NOT IN ('positive', 'negative', 'neutral', 'irrelevant')) AS n_other
FROM ({CURRENT_POSTS_SQL}) GROUP BY 1
"""

TOPIC_WORD_POLARITY_SQL = f"""
SELECT topic, word, positive_count, negative_count, positive_count + negative_count AS total_count,
  positive_count / (positive_count + negative_count) * 100 AS positive_pct
FROM (SELECT topic, word,
        CAST(sum(CASE WHEN sentiment = 'positive' THEN word_count ELSE 0 END) AS BIGINT) AS positive_count,
        CAST(sum(CASE WHEN sentiment = 'negative' THEN word_count ELSE 0 END) AS BIGINT) AS negative_count
      FROM ({WORD_COUNTS_BY_TOPIC_SQL}) GROUP BY 1, 2)
"""

TOPIC_EMERGING_WORDS_SQL = f"""
WITH w AS (
  SELECT lower({java_trim_sql('topic_name')}) AS topic, CAST(date_trunc('week', timezone('UTC', posted_at)) AS DATE) AS week_start, word
  FROM ({POLAR_WORDS_SQL}) WHERE posted_at IS NOT NULL
),
c AS (SELECT topic, week_start, word, count(*) AS word_count FROM w GROUP BY 1, 2, 3),
u AS (SELECT topic, word FROM w GROUP BY 1, 2 HAVING count(*) >= 20),
f AS (SELECT min(CAST(date_trunc('week', timezone('UTC', posted_at)) AS DATE)) AS first_week FROM ({POLAR_POSTS_SQL})),
r AS (
  SELECT c.topic, c.week_start, c.word, c.word_count, coalesce(b.word_count, 0) AS prev_count
  FROM c JOIN u ON c.topic IS NOT DISTINCT FROM u.topic AND c.word = u.word
  LEFT JOIN c b ON c.topic IS NOT DISTINCT FROM b.topic AND c.word = b.word AND b.week_start = c.week_start - 7
)
SELECT topic, week_start,
  CAST(row_number() OVER (PARTITION BY topic, week_start ORDER BY word_count - prev_count DESC, word) AS INTEGER) AS rank,
  word, word_count, prev_count, word_count - prev_count AS change
FROM r, f WHERE word_count > prev_count AND week_start > first_week
"""

TOPIC_SENTIMENT_SHIFT_SQL = f"""
WITH d AS (
  SELECT lower({java_trim_sql('topic_name')}) AS topic, {utc_day_sql('posted_at')} AS day, count(*) AS n_posts,
    count(*) FILTER (sentiment = 'negative') AS n_negative
  FROM ({POLAR_POSTS_SQL}) WHERE posted_at IS NOT NULL GROUP BY 1, 2
),
b AS (
  SELECT a.topic, a.day, a.n_posts, a.n_negative, coalesce(sum(p.n_posts), 0)::BIGINT AS prior_posts, sum(p.n_negative) AS prior_negative
  FROM d a LEFT JOIN d p ON a.topic IS NOT DISTINCT FROM p.topic AND p.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL
)
SELECT topic, day, n_posts, n_negative, n_negative / n_posts AS negative_share, prior_posts,
  CASE WHEN prior_posts > 0 THEN prior_negative / prior_posts END AS prior_share,
  n_negative / n_posts - CASE WHEN prior_posts > 0 THEN prior_negative / prior_posts END AS shift
FROM b
"""
