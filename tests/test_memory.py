"""Jobs over the words of posts keep no group for each post and word in memory."""

import datetime as dt
import re

from sentiflow.plans import lexicon, phrases, timeline
from sentiflow.streaming.jobs import COUNT_LINES_SCHEMA, FEED_SCHEMA, LOOKUP_REQUESTS_SCHEMA

# All rows below are made up for the tests.
DAY = dt.datetime(2026, 1, 5, 9)


def _tables(spark, tmp_path):
    later = DAY + dt.timedelta(days=2)
    feed = [(1, 1, "g", "Positive", "good good game", DAY, DAY), (2, 1, "g", "negative", "the game", later, later), (3, 2, "g", "Neutral", None, DAY, DAY)]
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(str(tmp_path / "tweet_feed.parquet"))
    counts = [(1, "a", "positive,good,3"), (2, "a", "negative,good,1"), (3, "a", "negative,bad,1")]
    spark.createDataFrame(counts, COUNT_LINES_SCHEMA).write.parquet(str(tmp_path / "count_lines.parquet"))
    requests = [(1, DAY, "Good"), (2, DAY, "good game"), (3, DAY, "?")]
    spark.createDataFrame(requests, LOOKUP_REQUESTS_SCHEMA).write.parquet(str(tmp_path / "lookup_requests.parquet"))
    return str(tmp_path)


def _groups_by_post_and(column, df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [keys for keys in re.findall(r"Aggregate \[([^\]]*)\]", plan) if "tweet_id#" in keys and f"{column}#" in keys]


def test_scores(spark, tmp_path):
    scores = lexicon.tweet_polarity_score(spark, _tables(spark, tmp_path))
    assert not _groups_by_post_and("word", scores)
    assert sorted(map(tuple, scores.collect())) == [(1, 3, 2, 75.0, "positive"), (2, 1, 0, None, None), (3, 0, 0, None, None)]


def test_first_weeks(spark, tmp_path):
    words = timeline.emerging_words(spark, _tables(spark, tmp_path))
    assert not _groups_by_post_and("word", words)
    assert sorted(map(tuple, words.collect())) == [("game", DAY.date(), 2, 2), ("good", DAY.date(), 2, 1)]


def test_phrases(spark, tmp_path, monkeypatch):
    written, materialize = [], phrases.materialize
    monkeypatch.setattr(phrases, "materialize", lambda df, job: written.append(df) or materialize(df, job))
    answers = phrases.phrase_lookup(spark, _tables(spark, tmp_path))
    assert not any(_groups_by_post_and("phrase", df) for df in written)
    assert sorted(tuple(r)[:5] for r in answers.collect()) == [(1, "good", True, 1, 0), (2, "good game", True, 1, 0), (3, None, False, 0, 0)]
