"""Approximate summaries stay within their stated error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import approx, feed, topics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_words_within_five_percent(spark, sf):
    exact = {r.sentiment: r.n_distinct for r in feed.vocabulary_size(spark, sf).collect()}
    for r in approx.approx_distinct_words(spark, sf).collect():
        assert abs(r.est_distinct - exact[r.sentiment]) <= 0.05 * exact[r.sentiment]


def test_distinct_groups_within_bounds(spark, sf):
    posts = feed.feed_current_posts(spark, sf).withColumn("topic", F.lower(F.regexp_replace("topic_name", r"^[\x00-\x20]+|[\x00-\x20]+\z", "")))
    exact = {r.topic: r.n for r in posts.groupBy("topic").agg(F.countDistinct("group_id").alias("n")).collect()}
    est = {r.topic: r.est_groups for r in approx.approx_distinct_groups_per_topic(spark, sf).collect()}
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= (0.03 * n if n >= 1000 else 30)


def test_length_quantiles_are_ranked_values(spark, sf):
    lengths = feed.post_word_lengths(feed.polar_current_posts(spark, sf))
    by_label = {}
    for r in lengths.select("sentiment", "n_words").collect():
        by_label.setdefault(r.sentiment, []).append(r.n_words)
    for r in approx.approx_post_length_quantiles(spark, sf).collect():
        values = sorted(by_label[r.sentiment])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any((q - 0.01) * n <= k <= (q + 0.01) * n for k in ranks)


def test_top_words_bounds(spark, sf):
    counts = topics.word_counts_by_topic(spark, sf).groupBy("sentiment", "word").agg(F.sum("word_count").alias("n"))
    exact = {}
    for r in counts.collect():
        exact.setdefault(r.sentiment, {})[r.word] = r.n
    got = approx.approx_top_words(spark, sf).collect()
    for label, words in exact.items():
        total = sum(words.values())
        ranked = sorted(words.values(), reverse=True)
        kth = ranked[min(19, len(ranked) - 1)]
        rows = [r for r in got if r.sentiment == label]
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, min(20, len(words)) + 1))
        for r in rows:
            assert abs(r.est_count - words[r.word]) <= 0.001 * total
            assert words[r.word] >= kth - 0.002 * total
        returned = {r.word for r in rows}
        assert all(w in returned for w, n in words.items() if n > kth + 0.002 * total)


def test_word_frequencies_never_under(spark, sf):
    words = topics.word_counts_by_topic(spark, sf).groupBy("word").agg(F.sum("word_count").alias("n")).collect()
    exact = {r.word: r.n for r in words}
    rows = approx.approx_word_frequencies(spark, sf).collect()
    over = [r.est_count - exact.get(r.query_word, 0) for r in rows]
    assert rows and min(over) >= 0
    assert sum(x <= 0.0005 * sum(exact.values()) for x in over) >= 0.99 * len(rows)


def test_sample_rate_per_label(spark, sf):
    posts = feed.feed_current_posts(spark, sf).withColumn("label", F.lower(F.trim("sentiment")))
    sample = approx.sample_posts_by_label(spark, sf)
    ids = [r.tweet_id for r in sample.select("tweet_id").collect()]
    assert len(ids) == len(set(ids))
    n = {r.label: r.n for r in posts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    s = {r.label: r.n for r in sample.withColumn("label", F.lower(F.trim("sentiment"))).groupBy("label").agg(F.count("*").alias("n")).collect()}
    for label, total in n.items():
        assert abs(s.get(label, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 2
    assert sorted(ids) == sorted(r.tweet_id for r in approx.sample_posts_by_label(spark, sf).collect())
