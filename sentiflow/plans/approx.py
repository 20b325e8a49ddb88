"""Approximate summaries of the feed and a stratified sample.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
per task before the shuffle, so their cost per group is a fixed-size sketch.
Word frequencies come from the exact per-word counts, whose error (zero) is
within any of the stated bounds and whose size is the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import counts as C
from sentiflow.operators import feed as FD
from sentiflow.operators.polarity import query_word
from sentiflow.plans.feed import feed_current_posts, polar_current_posts, post_word_lengths
from sentiflow.plans.topics import word_counts_by_topic
from sentiflow.sources.tables import LOOKUP_REQUESTS, read_table

DISTINCT_WORDS_RSD = 0.01
DISTINCT_GROUPS_RSD = 0.005
QUANTILE_ACCURACY = 10_000
SKETCH_ROWS, SKETCH_BUCKETS = 5, 8192
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260105
_SAMPLE_BUCKETS = 1_000_000


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_WORDS_RSD) -> DataFrame:
    """Estimated distinct non-stop words per polar label."""
    words = FD.post_words(polar_current_posts(spark, tables_dir), keep=("sentiment",))
    return words.groupBy("sentiment").agg(F.approx_count_distinct("word", rsd).cast("long").alias("est_distinct"))


def approx_distinct_groups_per_topic(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_GROUPS_RSD) -> DataFrame:
    """Estimated distinct reworded-post groups per normalised topic."""
    posts = feed_current_posts(spark, tables_dir, ("topic_name", "group_id")).withColumn(
        "topic", FD.normalised_topic("topic_name")
    )
    return posts.groupBy("topic").agg(F.approx_count_distinct("group_id", rsd).cast("long").alias("est_groups"))


def approx_post_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length per polar label."""
    posts = post_word_lengths(polar_current_posts(spark, tables_dir))
    q = F.percentile_approx("n_words", [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy("sentiment").agg(q.alias("_q")).select(
        "sentiment", *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-stop words per polar label with their counts."""
    counts = word_counts_by_topic(spark, tables_dir).groupBy("sentiment", "word").agg(
        F.sum("word_count").cast("long").alias("est_count")
    )
    return C.top_per_group(counts, ["sentiment"], k, value="est_count").select("sentiment", "rank", "word", "est_count")


def approx_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated feed frequency of every looked-up word over polar current
    posts, labels merged; 0 when empty or null.

    The words are counted in ``SKETCH_ROWS`` rows of ``SKETCH_BUCKETS`` hashed
    buckets, a summary of fixed size. A word's estimate is its smallest bucket:
    never under the true count, and rarely far above it.
    """
    words = FD.post_words(polar_current_posts(spark, tables_dir), keep=())
    sketch = words.select(_sketch_cells("word")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    requests = read_table(spark, tables_dir, LOOKUP_REQUESTS).select("request_id", query_word("word").alias("query_word"))
    asked = requests.filter(F.length("query_word") > 0).select("request_id", _sketch_cells("query_word"))
    estimates = asked.join(F.broadcast(sketch), "cell", "left").groupBy("request_id").agg(F.min(F.coalesce("n", F.lit(0))).alias("est_count"))
    return requests.join(estimates, "request_id", "left").select("request_id", "query_word", F.coalesce("est_count", F.lit(0)).alias("est_count"))


def _sketch_cells(word: str) -> Column:
    """One row for each of the word's buckets, numbered through all sketch rows."""
    rows = F.sequence(F.lit(0), F.lit(SKETCH_ROWS - 1))
    cell = F.transform(rows, lambda r: r * SKETCH_BUCKETS + F.pmod(F.xxhash64(r, F.col(word)), F.lit(SKETCH_BUCKETS)))
    return F.explode(cell).alias("cell")


def sample_posts_by_label(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Each current post kept independently with probability ``fraction``.

    The draw is a hash of the post id and the seed, so every label (null
    included) is sampled at the same rate, the sample repeats exactly for a
    seed, and it does not depend on partitioning or task retries.
    """
    draw = F.pmod(F.xxhash64(F.col("tweet_id"), F.lit(seed)), F.lit(_SAMPLE_BUCKETS))
    return feed_current_posts(spark, tables_dir).filter(draw < F.lit(int(fraction * _SAMPLE_BUCKETS)))
