"""The count files as a lexicon: scoring posts and comparing with the feed.

Scoring joins word occurrences to the count files' polarity table on the
word; the join is left to adaptive execution (broadcast of a small table,
split of skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array
from sentiflow.operators import feed as FD
from sentiflow.plans.count_files import WORD_POLARITY_SQL, files_word_polarity
from sentiflow.plans.feed import (
    POLARITY_SHARE_SQL,
    feed_current_posts,
    feed_polarity_share,
    polar_current_posts,
)
from sentiflow.plans.sql import CURRENT_POSTS_SQL, POLAR_POSTS_SQL, POST_WORDS_SQL, label_sql
from sentiflow.sources.workspace import materialize

MIN_DRIFT_TOTAL = 20


def score_posts(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per post: non-stop words, known words and the mean positive share of
    the known occurrences (repeats weigh each time).

    The polarity table is written first. Both sides of the join then come
    straight from a shuffle, so adaptive execution can split the partition of
    a word that many posts use, or broadcast a small table. Occurrences are
    joined as they are: grouping them by post and word first would keep nearly
    every one of them in a task's memory. A post without words stays as one
    row without a word.
    """
    words = posts.select("tweet_id", F.explode_outer(content_word_array("text")).alias("word"))
    lexicon = materialize(polarity.select(F.col("word").alias("_w"), "positive_pct"), "lexicon")
    scored = words.join(lexicon, words["word"] == lexicon["_w"], "left").groupBy("tweet_id").agg(
        F.count("word").cast("int").alias("n_words"),
        F.count("positive_pct").cast("int").alias("n_known"),
        F.avg("positive_pct").alias("score"),
    )
    return scored.withColumn(
        "lexicon_label",
        F.when(F.col("score") > 50, F.lit("positive")).when(F.col("score") < 50, F.lit("negative")),
    )


def tweet_polarity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current post scored by the positive share of its words in the
    count files, with a lexicon label."""
    posts = feed_current_posts(spark, tables_dir, ("text",))
    return score_posts(posts, files_word_polarity(spark, tables_dir))


def label_noise_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reworded posts whose polar label is not that of most of their words."""
    posts = polar_current_posts(spark, tables_dir, columns=("group_id", "text"))
    labels = posts.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum(F.when(F.col("sentiment") == "positive", 1).otherwise(-1)).alias("_side")
    )
    uses = FD.post_words(posts, keep=("group_id",))
    lexicon = materialize(files_word_polarity(spark, tables_dir).select(F.col("word").alias("_w"), "positive_pct"), "lexicon")
    words = uses.join(lexicon, uses["word"] == lexicon["_w"]).groupBy("group_id").agg(
        F.count_if(F.col("positive_pct") > 50).alias("n_positive_words"),
        F.count_if(F.col("positive_pct") < 50).alias("n_negative_words"),
    )
    margin = F.col("n_positive_words") - F.col("n_negative_words")
    return labels.join(words, "group_id").filter(F.signum("_side") * F.signum(margin) < 0).select(
        "group_id",
        F.when(F.col("_side") > 0, "positive").otherwise("negative").alias("label"),
        F.when(margin > 0, "positive").otherwise("negative").alias("lexicon_label"),
        "n_posts",
        "n_positive_words",
        "n_negative_words",
    )


def lexicon_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polar label: how often the lexicon label agrees with it."""
    posts = polar_current_posts(spark, tables_dir)
    scored = score_posts(posts, files_word_polarity(spark, tables_dir))
    joined = posts.select("tweet_id", "sentiment").join(scored, "tweet_id")
    out = joined.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count("lexicon_label").alias("n_scored"),
        F.count(F.when(F.col("lexicon_label") == F.col("sentiment"), 1)).alias("n_agree"),
    )
    return out.withColumn(
        "agreement", F.when(F.col("n_scored") > 0, F.col("n_agree") / F.col("n_scored")).cast("double")
    )


def polarity_drift(spark: SparkSession, tables_dir: str, min_total: int = MIN_DRIFT_TOTAL) -> DataFrame:
    """Positive share in the count files against the feed, for common words."""
    files = files_word_polarity(spark, tables_dir).filter(F.col("total_count") >= min_total)
    feed = feed_polarity_share(spark, tables_dir).filter(F.col("total_count") >= min_total)
    joined = files.select(
        "word", F.col("total_count").alias("files_total"), F.col("positive_pct").alias("files_pct")
    ).join(feed.select("word", F.col("total_count").alias("feed_total"), F.col("positive_pct").alias("feed_pct")), "word")
    return joined.select(
        "word", "files_total", "feed_total", "files_pct", "feed_pct", (F.col("feed_pct") - F.col("files_pct")).alias("drift")
    )


TWEET_POLARITY_SCORE_SQL = f"""
WITH occ AS (SELECT w.tweet_id, w.word, s.positive_pct FROM ({POST_WORDS_SQL}) w
             LEFT JOIN ({WORD_POLARITY_SQL}) s USING (word)),
     st AS (SELECT tweet_id, count(*) AS n_words, count(positive_pct) AS n_known, avg(positive_pct) AS score
            FROM occ GROUP BY tweet_id)
SELECT p.tweet_id, CAST(coalesce(st.n_words, 0) AS INTEGER) AS n_words, CAST(coalesce(st.n_known, 0) AS INTEGER) AS n_known,
  st.score, CASE WHEN st.score > 50 THEN 'positive' WHEN st.score < 50 THEN 'negative' END AS lexicon_label
FROM ({CURRENT_POSTS_SQL}) p LEFT JOIN st USING (tweet_id)
"""

LEXICON_AGREEMENT_SQL = f"""
WITH s AS ({TWEET_POLARITY_SCORE_SQL})
SELECT {label_sql('p.sentiment')} AS sentiment, count(*) AS n_posts, count(s.lexicon_label) AS n_scored,
  count(*) FILTER (WHERE s.lexicon_label = {label_sql('p.sentiment')}) AS n_agree,
  CASE WHEN count(s.lexicon_label) > 0
       THEN count(*) FILTER (WHERE s.lexicon_label = {label_sql('p.sentiment')}) / count(s.lexicon_label) END AS agreement
FROM ({CURRENT_POSTS_SQL}) p JOIN s USING (tweet_id)
WHERE {label_sql('p.sentiment')} IN ('positive', 'negative') GROUP BY 1
"""

POLARITY_DRIFT_SQL = f"""
SELECT f.word, f.total_count AS files_total, d.total_count AS feed_total, f.positive_pct AS files_pct,
  d.positive_pct AS feed_pct, d.positive_pct - f.positive_pct AS drift
FROM ({WORD_POLARITY_SQL}) f JOIN ({POLARITY_SHARE_SQL}) d USING (word)
WHERE f.total_count >= 20 AND d.total_count >= 20
"""

LABEL_NOISE_GROUPS_SQL = f"""
WITH p AS (SELECT tweet_id, group_id, sentiment FROM ({POLAR_POSTS_SQL})),
g AS (SELECT group_id, count(*) AS n_posts, 2 * count(*) FILTER (sentiment = 'positive') - count(*) AS side FROM p GROUP BY 1),
w AS (
  SELECT group_id, count(*) FILTER (positive_pct > 50) AS n_positive_words, count(*) FILTER (positive_pct < 50) AS n_negative_words
  FROM p JOIN ({POST_WORDS_SQL}) USING (tweet_id) JOIN ({WORD_POLARITY_SQL}) USING (word) GROUP BY 1
)
SELECT group_id, CASE WHEN side > 0 THEN 'positive' ELSE 'negative' END AS label,
  CASE WHEN n_positive_words > n_negative_words THEN 'positive' ELSE 'negative' END AS lexicon_label,
  n_posts, n_positive_words, n_negative_words
FROM g JOIN w USING (group_id)
WHERE side <> 0 AND n_positive_words <> n_negative_words AND (side > 0) <> (n_positive_words > n_negative_words)
"""
