"""Jobs over the post feed (``tweet_feed``): current posts, words and counts.

"Current posts" are the latest delivery of each post. Most jobs start from
them, so that re-deliveries and edits count once, in their latest form.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array, normalised_label
from sentiflow.operators import counts as C
from sentiflow.operators import feed as FD
from sentiflow.operators.polarity import POLARITY_COLUMNS, lookup_words, pivot_polarity as pivot, polarity_share as share
from sentiflow.plans.sql import (
    CURRENT_POSTS_SQL,
    POST_TOKENS_SQL,
    POST_WORDS_SQL,
    content_words_sql,
    format_two_decimals_sql,
    java_trim_sql,
    label_sql,
    query_word_sql,
)
from sentiflow.sources.files import count_file_line, write_count_file
from sentiflow.sources.tables import LOOKUP_REQUESTS, TWEET_FEED, read_table
from sentiflow.sources.workspace import fresh_output_dir, materialize


def feed_current_posts(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The latest delivery of each post, columns copied unchanged.

    ``columns`` names the columns a job needs besides ``tweet_id``: the
    latest row is picked as one struct, which the optimizer cannot prune,
    so narrowing it here keeps the parquet scan to those columns.
    """
    feed = read_table(spark, tables_dir, TWEET_FEED)
    if columns is not None:
        wanted = dict.fromkeys(c for c in columns if c not in ("tweet_id", "ingested_at"))
        feed = feed.select("tweet_id", "ingested_at", *wanted)
    return FD.current_posts(feed)


def polar_current_posts(
    spark: SparkSession, tables_dir: str, spelled: bool = False, columns: tuple[str, ...] = ("sentiment", "text")
) -> DataFrame:
    """Current posts with a polar label, ``sentiment`` normalised (or only
    trimmed when ``spelled``)."""
    return FD.polar_posts(feed_current_posts(spark, tables_dir, ("sentiment", *columns)), spelled=spelled)


def polar_post_words(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("sentiment",)) -> DataFrame:
    """Non-stop word occurrences of polar current posts (label normalised)."""
    return FD.post_words(polar_current_posts(spark, tables_dir), keep=("tweet_id", *keep))


def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_current_posts(spark, tables_dir)


def keep_polar_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery whose label is positive or negative, unchanged."""
    return FD.keep_polar_posts(read_table(spark, tables_dir, TWEET_FEED))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word occurrence of each current post with its 0-based position."""
    return FD.post_tokens(feed_current_posts(spark, tables_dir, ("text",))).select("tweet_id", "position", "word")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences of current posts without stop words; positions kept."""
    return C.remove_stop_words(tokenize_posts(spark, tables_dir))


def feed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-stop word counts per trimmed label spelling over polar current posts."""
    posts = polar_current_posts(spark, tables_dir, spelled=True)
    return C.count_words(FD.post_words(posts, keep=("sentiment",)))


def feed_report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's word counts with their position in report order."""
    return C.report_order(feed_word_counts(spark, tables_dir))


def feed_pivot_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, positive and negative counts with spellings merged."""
    return pivot(feed_word_counts(spark, tables_dir))


def feed_polarity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, counts, totals and shares of positive and negative use."""
    return share(feed_pivot_polarity(spark, tables_dir)).select(*POLARITY_COLUMNS)


def feed_to_count_file(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The feed's counts as headerless ``sentiment,word,count`` lines.

    The lines are written in report order to ``<output_dir>/word_counts``, in
    the same form the counting job writes, so the polarity step reads them.
    """
    out = output_dir or fresh_output_dir(spark, "feed_to_count_file")
    ranked = feed_report_order(spark, tables_dir)
    write_count_file(ranked, os.path.join(out, "word_counts"))
    return ranked.select("position", count_file_line().alias("line"))


def class_adjusted_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, its positive share corrected for class size.

    Raw shares favour the larger class. Here each side's count is divided by
    that side's total occurrences first: ``adjusted_positive_pct =
    (pos / N_pos) / (pos / N_pos + neg / N_neg) * 100``, so a word used at the
    same rate in both classes scores 50. The two class totals are one small
    aggregate, fetched as two numbers and used as literals.
    """
    pivot = materialize(feed_pivot_polarity(spark, tables_dir), "word_polarity_counts")
    totals = pivot.agg(F.sum("positive_count").alias("n_pos"), F.sum("negative_count").alias("n_neg")).first()
    n_pos, n_neg = float(totals["n_pos"] or 0), float(totals["n_neg"] or 0)
    pos_rate = F.col("positive_count") / F.lit(n_pos) if n_pos else F.lit(0.0)
    neg_rate = F.col("negative_count") / F.lit(n_neg) if n_neg else F.lit(0.0)
    total = F.col("positive_count") + F.col("negative_count")
    return pivot.select(
        "word",
        "positive_count",
        "negative_count",
        total.alias("total_count"),
        (F.try_divide(F.col("positive_count").cast("double"), total) * 100).alias("positive_pct"),
        (F.try_divide(pos_rate, pos_rate + neg_rate) * 100).alias("adjusted_positive_pct"),
    )


def label_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw label spelling occurs and what it normalises to."""
    feed = read_table(spark, tables_dir, TWEET_FEED)
    per_post = feed.groupBy("sentiment", "tweet_id").agg(F.count(F.lit(1)).alias("_n"))
    report = per_post.groupBy("sentiment").agg(
        F.sum("_n").cast("long").alias("n_deliveries"), F.count(F.lit(1)).alias("n_posts")
    )
    lab = normalised_label("sentiment")
    return report.select(
        "sentiment",
        lab.alias("normalised"),
        F.coalesce(lab.isin("positive", "negative"), F.lit(False)).alias("is_polar"),
        "n_deliveries",
        "n_posts",
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts delivered more than once, with how often and whether edited."""
    feed = read_table(spark, tables_dir, TWEET_FEED)
    per_text = feed.groupBy("tweet_id", "text").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")
    )
    return (
        per_text.groupBy("tweet_id")
        .agg(
            F.sum("_n").cast("long").alias("n_deliveries"),
            F.count(F.lit(1)).alias("n_texts"),
            F.min("_first").alias("first_ingested_at"),
            F.max("_last").alias("last_ingested_at"),
        )
        .filter(F.col("n_deliveries") >= 2)
    )


def group_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reworded posts whose current posts disagree on the label."""
    posts = FD.with_label(feed_current_posts(spark, tables_dir, ("group_id", "sentiment")))
    per_label = posts.groupBy("group_id", "label").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_label.groupBy("group_id").agg(
        F.sum("_n").cast("long").alias("n_posts"),
        F.array_sort(F.collect_list("label")).alias("labels"),
    )
    return groups.filter(F.size("labels") >= 2)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polar label: posts, non-stop word occurrences and distinct words."""
    posts = polar_current_posts(spark, tables_dir)
    n_posts = posts.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_posts"))
    per_word = C.count_words(FD.post_words(posts, keep=("sentiment",)))
    words = per_word.groupBy("sentiment").agg(
        F.sum("word_count").cast("long").alias("n_occurrences"), F.count(F.lit(1)).alias("n_distinct")
    )
    return (
        n_posts.join(words, "sentiment", "left")
        .fillna(0, subset=["n_occurrences", "n_distinct"])
        .select("sentiment", "n_posts", "n_occurrences", "n_distinct")
    )


def post_word_lengths(posts: DataFrame) -> DataFrame:
    """Posts with ``n_words``: their non-stop word count (0 for no text)."""
    return posts.withColumn(
        "n_words", F.when(F.col("text").isNull(), 0).otherwise(F.size(content_word_array("text"))).cast("int")
    )


def post_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised label: posts, words, mean and maximum length, empties."""
    posts = post_word_lengths(FD.with_label(feed_current_posts(spark, tables_dir, ("sentiment", "text"))))
    return posts.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_words").cast("long").alias("total_words"),
        (F.sum("n_words") / F.count(F.lit(1))).cast("double").alias("mean_words"),
        F.max("n_words").cast("int").alias("max_words"),
        F.count(F.when(F.col("n_words") == 0, 1)).alias("n_empty"),
    )


def most_polar_words(spark: SparkSession, tables_dir: str, min_total: int = 50, k: int = 25) -> DataFrame:
    """The ``k`` most one-sided words per side among words used ``min_total`` times."""
    shares = feed_polarity_share(spark, tables_dir).filter(F.col("total_count") >= min_total)
    sides = shares.select(
        F.explode(
            F.array(
                F.struct(F.lit("positive").alias("side"), F.col("positive_pct").alias("pct")),
                F.struct(F.lit("negative").alias("side"), F.col("negative_pct").alias("pct")),
            )
        ).alias("_s"),
        "word",
        "total_count",
    ).select("_s.side", "word", "total_count", "_s.pct")
    from pyspark.sql import Window

    w = Window.partitionBy("side").orderBy(F.col("pct").desc(), F.col("total_count").desc(), F.col("word").asc())
    return (
        sides.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("side", "rank", "word", "total_count", "pct")
    )


def feed_word_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup request answered from the feed's own polarity table."""
    requests = read_table(spark, tables_dir, LOOKUP_REQUESTS)
    answers = lookup_words(
        requests, feed_polarity_share(spark, tables_dir), columns=("positive_count", "negative_count", "positive_pct", "negative_pct")
    )
    return answers.select(
        "request_id", "query_word", "found", "positive_count", "negative_count", "positive_pct", "negative_pct"
    )


CURRENT_POSTS_REFERENCE_SQL = CURRENT_POSTS_SQL

KEEP_POLAR_POSTS_SQL = f"SELECT * FROM tweet_feed WHERE {label_sql()} IN ('positive', 'negative')"

TOKENIZE_POSTS_SQL = POST_TOKENS_SQL

REMOVE_STOP_WORDS_SQL = POST_WORDS_SQL

FEED_WORD_COUNTS_SQL = f"""
SELECT {java_trim_sql('p.sentiment')} AS sentiment, w.word, count(*) AS word_count
FROM ({CURRENT_POSTS_SQL}) p JOIN ({POST_WORDS_SQL}) w USING (tweet_id)
WHERE {label_sql('p.sentiment')} IN ('positive', 'negative')
GROUP BY 1, 2
"""

FEED_REPORT_ORDER_SQL = f"""
SELECT sentiment, word, word_count,
  row_number() OVER (ORDER BY CASE lower(sentiment) WHEN 'positive' THEN 0 WHEN 'negative' THEN 1 ELSE 2 END,
                     sentiment COLLATE "C", word_count DESC, word COLLATE "C") AS position
FROM ({FEED_WORD_COUNTS_SQL})
"""

FEED_TO_COUNT_FILE_SQL = f"""
SELECT position, sentiment || ',' || word || ',' || CAST(word_count AS VARCHAR) AS line FROM ({FEED_REPORT_ORDER_SQL})
"""

PIVOT_POLARITY_SQL = f"""
SELECT word,
  CAST(sum(CASE WHEN lower(sentiment) = 'positive' THEN word_count ELSE 0 END) AS BIGINT) AS positive_count,
  CAST(sum(CASE WHEN lower(sentiment) = 'negative' THEN word_count ELSE 0 END) AS BIGINT) AS negative_count
FROM ({FEED_WORD_COUNTS_SQL}) GROUP BY word
"""


def shares_sql(pivot_sql: str) -> str:
    """Totals and two-decimal shares over a ``word, positive_count, negative_count`` relation."""
    return f"""
SELECT word, positive_count, negative_count, total_count,
  positive_count / total_count * 100 AS positive_pct,
  negative_count / total_count * 100 AS negative_pct,
  {format_two_decimals_sql('positive_count / total_count * 100')} AS positive_share,
  {format_two_decimals_sql('negative_count / total_count * 100')} AS negative_share
FROM (SELECT *, positive_count + negative_count AS total_count FROM ({pivot_sql})) WHERE total_count <> 0
"""


POLARITY_SHARE_SQL = shares_sql(PIVOT_POLARITY_SQL)

LABEL_SPELLING_REPORT_SQL = f"""
SELECT sentiment, {label_sql()} AS normalised,
  coalesce({label_sql()} IN ('positive', 'negative'), false) AS is_polar,
  count(*) AS n_deliveries, count(DISTINCT tweet_id) AS n_posts
FROM tweet_feed GROUP BY sentiment
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT tweet_id, count(*) AS n_deliveries,
  count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS n_texts,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM tweet_feed GROUP BY tweet_id HAVING count(*) >= 2
"""

GROUP_LABEL_CONFLICTS_SQL = f"""
SELECT group_id, count(*) AS n_posts,
  list_sort(list_distinct(list({label_sql()}) FILTER (WHERE {label_sql()} IS NOT NULL))) AS labels
FROM ({CURRENT_POSTS_SQL}) GROUP BY group_id
HAVING count(DISTINCT {label_sql()}) >= 2
"""

VOCABULARY_SIZE_SQL = f"""
WITH posts AS (SELECT {label_sql()} AS sentiment, tweet_id FROM ({CURRENT_POSTS_SQL})
               WHERE {label_sql()} IN ('positive', 'negative')),
     words AS (SELECT p.sentiment, w.word FROM posts p JOIN ({POST_WORDS_SQL}) w USING (tweet_id))
SELECT p.sentiment, p.n_posts, coalesce(w.n_occurrences, 0) AS n_occurrences, coalesce(w.n_distinct, 0) AS n_distinct
FROM (SELECT sentiment, count(*) AS n_posts FROM posts GROUP BY 1) p
LEFT JOIN (SELECT sentiment, count(*) AS n_occurrences, count(DISTINCT word) AS n_distinct FROM words GROUP BY 1) w
USING (sentiment)
"""

POST_LENGTH_STATS_SQL = f"""
WITH posts AS (
  SELECT {label_sql()} AS label,
    CAST(coalesce(len({content_words_sql('text')}), 0) AS INTEGER) AS n_words
  FROM ({CURRENT_POSTS_SQL}))
SELECT label, count(*) AS n_posts, CAST(sum(n_words) AS BIGINT) AS total_words,
  sum(n_words) / count(*) AS mean_words, max(n_words) AS max_words,
  count(*) FILTER (WHERE n_words = 0) AS n_empty
FROM posts GROUP BY label
"""

MOST_POLAR_WORDS_SQL = f"""
WITH s AS (SELECT * FROM ({POLARITY_SHARE_SQL}) WHERE total_count >= 50),
sides AS (SELECT 'positive' AS side, word, total_count, positive_pct AS pct FROM s
          UNION ALL SELECT 'negative', word, total_count, negative_pct FROM s)
SELECT side, CAST(rank AS INTEGER) AS rank, word, total_count, pct FROM (
  SELECT *, row_number() OVER (PARTITION BY side ORDER BY pct DESC, total_count DESC, word COLLATE "C") AS rank FROM sides)
WHERE rank <= 25
"""

FEED_WORD_LOOKUP_SQL = f"""
WITH r AS (SELECT request_id, {query_word_sql('word')} AS query_word FROM lookup_requests)
SELECT r.request_id, r.query_word, coalesce(s.word IS NOT NULL, false) AS found,
  s.positive_count, s.negative_count, s.positive_pct, s.negative_pct
FROM r LEFT JOIN ({POLARITY_SHARE_SQL}) s ON r.query_word = s.word AND r.query_word <> ''
"""

CLASS_ADJUSTED_POLARITY_SQL = f"""
WITH p AS ({PIVOT_POLARITY_SQL}), t AS (SELECT sum(positive_count) AS np, sum(negative_count) AS nn FROM p)
SELECT word, positive_count, negative_count, positive_count + negative_count AS total_count,
  positive_count / (positive_count + negative_count) * 100 AS positive_pct,
  (coalesce(positive_count / np, 0)) / (coalesce(positive_count / np, 0) + coalesce(negative_count / nn, 0)) * 100
    AS adjusted_positive_pct
FROM p, t
"""
