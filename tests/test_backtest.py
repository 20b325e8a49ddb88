"""The backtest on weeks with one label, new words and posts without words."""

import datetime as dt
import os

import duckdb

import oracle
from sentiflow.plans.backtest import CLASSIFIER_BACKTEST_SQL, classifier_backtest

# All posts are made up for the test.
POSTS = [
    (5, "Positive", "great game"),
    (6, "positive", "great"),
    (13, "Negative", "awful game"),  # the only label known so far is positive
    (14, "Positive", None),
    (20, "Negative", "awful awful"),
    (21, "Positive", "great fun"),
    (21, "Neutral", "awful"),
    (None, "Negative", "awful"),
]


def test_weeks_learn_from_earlier_ones_only(spark, tmp_out):
    day = lambda d: d and dt.datetime(2026, 1, d, 12)
    rows = [(i, i, "Game", label, text, day(d), dt.datetime(2026, 2, 1)) for i, (d, label, text) in enumerate(POSTS)]
    feed = spark.createDataFrame(rows, "tweet_id long, group_id long, topic_name string, sentiment string, text string, posted_at timestamp, ingested_at timestamp")
    feed.write.parquet(os.path.join(tmp_out, "tweet_feed.parquet"))
    found = oracle.spark_rows(classifier_backtest(spark, tmp_out))
    assert found == [(dt.date(2026, 1, 12), 2, 1, 1, 0.5, 0.5), (dt.date(2026, 1, 19), 2, 2, 1, 1.0, 0.5)]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW tweet_feed AS SELECT * FROM read_parquet('{tmp_out}/tweet_feed.parquet/*.parquet')")
    assert found == oracle.duck_rows(con, CLASSIFIER_BACKTEST_SQL)
