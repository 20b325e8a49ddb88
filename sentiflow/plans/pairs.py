"""Word pairs: adjacent bigrams and co-occurrence within posts.

Bigrams are built inside each post's row (array slicing), so nothing moves
until the final count. Co-occurrence counts pairs of distinct words per post;
a pair can only reach ``min_posts`` posts when both of its words do, so
words below that document frequency are removed first. This pruning is
exact and keeps long posts from generating pairs of rare words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array
from sentiflow.plans.feed import polar_current_posts
from sentiflow.plans.sql import POLAR_POSTS_SQL, content_words_sql
from sentiflow.sources.workspace import materialize

MIN_COOCCURRENCE_POSTS = 10


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent non-stop word pairs per polar label."""
    posts = polar_current_posts(spark, tables_dir).select("sentiment", content_word_array("text").alias("w"))
    n = F.size("w")
    pairs = posts.filter(n >= 2).select(
        "sentiment", F.explode(F.arrays_zip(F.slice("w", 1, n - 1), F.slice("w", 2, n - 1))).alias("p")
    )
    return (
        pairs.select("sentiment", F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second"))
        .groupBy("sentiment", "first", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_cooccurrence(spark: SparkSession, tables_dir: str, min_posts: int = MIN_COOCCURRENCE_POSTS) -> DataFrame:
    """Unordered pairs of different words found together in ``min_posts`` or
    more polar posts of one label."""
    posts = polar_current_posts(spark, tables_dir).select(
        "tweet_id", "sentiment", F.array_distinct(content_word_array("text")).alias("w")
    )
    post_words = posts.select("tweet_id", "sentiment", F.explode("w").alias("word"))
    frequent = (
        post_words.groupBy("sentiment", "word")
        .agg(F.count(F.lit(1)).alias("_df"))
        .filter(F.col("_df") >= min_posts)
        .drop("_df")
    )
    frequent = materialize(frequent, "frequent_words")
    kept = post_words.join(frequent, ["sentiment", "word"], "left_semi")
    sets = kept.groupBy("tweet_id", "sentiment").agg(F.array_sort(F.collect_list("word")).alias("w"))
    firsts = sets.filter(F.size("w") >= 2).select("sentiment", "w", F.posexplode("w").alias("_i", "word_a"))
    pairs = firsts.select("sentiment", "word_a", F.explode(F.slice("w", F.col("_i") + 2, F.size("w"))).alias("word_b"))
    return (
        pairs.groupBy("sentiment", "word_a", "word_b")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .filter(F.col("n_posts") >= min_posts)
    )


BIGRAM_COUNTS_SQL = f"""
WITH p AS (SELECT sentiment, {content_words_sql('text')} AS w FROM ({POLAR_POSTS_SQL}))
SELECT sentiment, w[i] AS first, w[i + 1] AS second, count(*) AS n
FROM (SELECT sentiment, w, unnest(range(1, len(w))) AS i FROM p WHERE len(w) >= 2)
GROUP BY 1, 2, 3
"""

WORD_COOCCURRENCE_SQL = f"""
WITH p AS (SELECT tweet_id, sentiment, unnest(list_distinct({content_words_sql('text')})) AS word FROM ({POLAR_POSTS_SQL}))
SELECT a.sentiment, a.word AS word_a, b.word AS word_b, count(*) AS n_posts
FROM p a JOIN p b ON a.tweet_id = b.tweet_id AND a.word < b.word COLLATE "C"
GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""
