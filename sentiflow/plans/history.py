"""Answers from the feed as it stood at an earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array
from sentiflow.operators.asof import post_versions, sums_as_of
from sentiflow.operators.feed import polar_posts
from sentiflow.operators.polarity import query_word
from sentiflow.plans.sql import content_words_sql, label_sql, query_word_sql
from sentiflow.sources.tables import LOOKUP_REQUESTS, TWEET_FEED, read_table


def lookup_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request answered from the deliveries that had arrived when it was made.

    Of every post the latest delivery up to that moment counts, so an answer never
    changes afterwards. Only words that someone looked up are followed over time.
    """
    requests = read_table(spark, tables_dir, LOOKUP_REQUESTS).select("request_id", query_word().alias("query_word"), F.col("requested_at").alias("at"))
    feed = read_table(spark, tables_dir, TWEET_FEED).select("tweet_id", "ingested_at", "sentiment", "text")
    versions = polar_posts(post_versions(feed))
    words = versions.select("ingested_at", "replaced_at", "sentiment", F.explode(content_word_array("text")).alias("query_word"))
    words = words.join(requests.select("query_word").distinct(), "query_word", "left_semi")
    moments = F.explode(F.array(F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("step"))))
    changes = words.select("query_word", "sentiment", moments.alias("change")).where("change.at is not null")
    step = lambda label: F.when(F.col("sentiment") == label, F.col("change.step")).otherwise(0)
    changes = changes.select("query_word", "change.at", step("positive").alias("positive"), step("negative").alias("negative"))

    answers = sums_as_of(requests, changes, "query_word", "at", ("positive", "negative"))
    total = F.col("positive") + F.col("negative")
    known = lambda value: F.when(total > 0, value)
    return answers.select(
        "request_id",
        "query_word",
        (total > 0).alias("found"),
        known(F.col("positive")).alias("positive_count"),
        known(F.col("negative")).alias("negative_count"),
        known(F.col("positive") / total * 100).alias("positive_pct"),
        known(F.col("negative") / total * 100).alias("negative_pct"),
    )


LOOKUP_AS_OF_REQUEST_SQL = f"""
WITH d AS (SELECT DISTINCT ON (tweet_id, ingested_at) tweet_id, ingested_at, sentiment, text FROM tweet_feed),
     v AS (SELECT *, lead(ingested_at) OVER (PARTITION BY tweet_id ORDER BY ingested_at) AS replaced_at FROM d),
     w AS (SELECT ingested_at, replaced_at, {label_sql()} AS label, unnest({content_words_sql('text')}) AS word
           FROM v WHERE {label_sql()} IN ('positive', 'negative')),
     r AS (SELECT request_id, requested_at, {query_word_sql()} AS query_word FROM lookup_requests),
     c AS (SELECT r.request_id, count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n
           FROM r JOIN w ON w.word = r.query_word AND w.ingested_at <= r.requested_at
                        AND (w.replaced_at IS NULL OR w.replaced_at > r.requested_at)
           GROUP BY r.request_id)
SELECT r.request_id, r.query_word, c.p IS NOT NULL AS found, c.p AS positive_count, c.n AS negative_count,
  c.p / (c.p + c.n) * 100 AS positive_pct, c.n / (c.p + c.n) * 100 AS negative_pct
FROM r LEFT JOIN c USING (request_id)
"""
