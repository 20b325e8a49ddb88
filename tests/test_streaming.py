"""Streaming jobs over small arriving files: results, restarts, late data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sentiflow.streaming import jobs
from sentiflow.streaming.tables import UpsertTable

# All rows below are made up for the tests.
FEED = jobs.FEED_SCHEMA


def _arrive(spark, root, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"arrival={i:05d}"))


def _t(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute)


def test_word_counts_resume_after_stop(spark, tmp_out):
    src, out = os.path.join(tmp_out, "src"), os.path.join(tmp_out, "out")
    schema = jobs.LABELLED_LINES_SCHEMA
    _arrive(spark, src, 0, [(1, "a.csv", "sentiment,text"), (2, "a.csv", "Positive,good game")], schema)
    first = {(r.sentiment, r.word): r.word_count for r in jobs.stream_word_counts(spark, src, out).collect()}
    assert first == {("Positive", "good"): 1, ("Positive", "game"): 1}
    _arrive(spark, src, 1, [(3, "b.txt", "positive\tgood"), (4, "b.txt", "Positive good good"), (5, "b.txt", "")], schema)
    again = {(r.sentiment, r.word): r.word_count for r in jobs.stream_word_counts(spark, src, out).collect()}
    assert again == {("Positive", "good"): 3, ("Positive", "game"): 1, ("positive", "good"): 1}
    assert {(r.sentiment, r.word): r.word_count for r in jobs.stream_word_counts(spark, src, out).collect()} == again


def test_clean_corpus_exactly_once_across_runs(spark, tmp_out):
    src, out = os.path.join(tmp_out, "src"), os.path.join(tmp_out, "out")
    schema = jobs.EXPORT_LINES_SCHEMA
    _arrive(spark, src, 0, [(1, "e1", 1, "1,G,Positive,fine"), (2, "e1", 2, "2,G,Neutral,x")], schema)
    jobs.stream_clean_corpus(spark, src, out)
    _arrive(spark, src, 1, [(3, "e2", 1, '3,G,Negative,"a, b"')], schema)
    jobs.stream_clean_corpus(spark, src, out)
    got = sorted((r.line_id, r.cleaned_line) for r in jobs.stream_clean_corpus(spark, src, out).collect())
    assert got == [(1, "Positive,fine"), (3, "Negative,a  b")]


def test_first_delivery_wins_within_and_across_batches(spark, tmp_out):
    src, out = os.path.join(tmp_out, "src"), os.path.join(tmp_out, "out")
    _arrive(spark, src, 0, [
        (1, 1, "g", "Positive", "later copy", _t(5, 9), _t(5, 11)),
        (1, 1, "g", "Positive", "first", _t(5, 9), _t(5, 10)),
        (2, 1, "g", None, None, None, _t(5, 12)),
    ], FEED)
    jobs.stream_dedup_feed(spark, src, out)
    _arrive(spark, src, 1, [(1, 1, "g", "Negative", "edited", _t(5, 9), _t(6, 1)), (3, 2, "g", "Negative", "new", _t(6, 2), _t(6, 3))], FEED)
    got = {r.tweet_id: r.text for r in jobs.stream_dedup_feed(spark, src, out).collect()}
    assert got == {1: "first", 2: None, 3: "new"}


def test_repeated_batches_add_no_deliveries(spark, tmp_out):
    src, out = os.path.join(tmp_out, "src"), os.path.join(tmp_out, "out")
    for day in (5, 6, 7):  # every post comes again each day, edited, two days' files at a time
        _arrive(spark, src, day, [(i, i, "g", "Positive", f"day {day}", _t(5, 9), _t(day, i)) for i in range(day, day + 4)] * 2, FEED)
    expected = {5: "day 5", 6: "day 5", 7: "day 5", 8: "day 5", 9: "day 6", 10: "day 7"}
    assert sorted((r.tweet_id, r.text) for r in jobs.stream_dedup_feed(spark, src, out, 2).collect()) == sorted(expected.items())
    # A stop after a batch was written but before its progress was noted leaves its rows behind.
    spark.read.schema(FEED).parquet(os.path.join(src, "arrival=00005")).write.mode("append").parquet(os.path.join(out, "earliest"))
    _arrive(spark, src, 8, [(11, 1, "g", None, "new", None, _t(8, 1))], FEED)
    assert sorted((r.tweet_id, r.text) for r in jobs.stream_dedup_feed(spark, src, out).collect()) == sorted((expected | {11: "new"}).items())


def test_windowed_counts_drop_late_posts(spark, tmp_out):
    first = os.path.join(tmp_out, "first")
    _arrive(spark, first, 0, [
        (1, 1, "g", "Positive", "good game", _t(5, 9, 10), _t(5, 9, 20)),
        (2, 1, "g", " positive", "good", _t(5, 9, 50), _t(5, 11, 40)),
        (3, 1, "g", "Positive", "good", _t(5, 8, 0), _t(5, 10, 30)),
        (4, 1, "g", "Neutral", "good", _t(5, 9, 0), _t(5, 9, 1)),
    ], FEED)
    _arrive(spark, first, 1, [(5, 1, "g", "Positive", None, _t(6, 12), _t(6, 15))], FEED)
    windows = jobs.stream_windowed_word_counts(spark, first, os.path.join(tmp_out, "out"))
    got = sorted((r.window_start, r.window_end, r.sentiment, r.word, r.word_count) for r in windows.collect())
    assert got == [(_t(5, 9), _t(5, 10), "positive", "game", 1), (_t(5, 9), _t(5, 10), "positive", "good", 2)]
    assert F is not None


def test_alert_is_raised_once_while_the_run_goes_on(spark, tmp_out):
    src, out = os.path.join(tmp_out, "src"), os.path.join(tmp_out, "out")
    ids = iter(range(1000))

    def hour(topic, h, positive, negative, late=0):
        labels = ["Positive"] * positive + [" negative"] * negative
        return [(next(ids), 1, topic, label, None, _t(5, h, 30), _t(5, h, 40) + dt.timedelta(hours=late)) for label in labels]

    def alerts():
        return sorted((r.topic or "", r.started_at.hour, r.n_posts, r.n_negative) for r in jobs.stream_negative_topic_alerts(spark, src, out).collect())

    # Topic a is negative from hour 1 on; b has an even hour between; c a gap; the fourth topic has no name.
    rows = hour("a", 0, 2, 1) + hour(" A", 1, 0, 1) + hour("a", 2, 1, 2) + hour("a", 3, 1, 3) + hour("a", 2, 9, 0, late=5)
    rows += hour("b", 1, 0, 2) + hour("b", 2, 0, 2) + hour("b", 3, 1, 1) + hour("b", 4, 0, 2) + hour("c", 1, 0, 1) + hour("c", 2, 0, 1) + hour("c", 4, 0, 1)
    rows += hour(None, 1, 0, 1) + hour(None, 2, 0, 1) + hour(None, 3, 0, 1)
    _arrive(spark, src, 0, rows, FEED)
    assert alerts() == []  # hour 3 may still change
    _arrive(spark, src, 1, hour("a", 4, 0, 1) + hour("a", 5, 0, 1) + hour("a", 6, 0, 1) + hour("a", 7, 0, 1), FEED)
    raised = [("", 1, 3, 3), ("a", 1, 8, 6)]
    assert alerts() == raised  # the run still goes on
    _arrive(spark, src, 2, hour("a", 8, 3, 0) + hour("c", 9, 0, 1) + hour("c", 10, 0, 1) + hour("c", 11, 0, 1) + hour("d", 20, 1, 0), FEED)
    assert alerts() == [*raised, ("c", 9, 3, 3)]
    assert alerts() == [*raised, ("c", 9, 3, 3)]


def test_merge_sends_no_keys_to_the_driver(spark, tmp_out):
    table = UpsertTable(spark, tmp_out, ("word",), "word string, n bigint")
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], table.schema), 0)
    merged = table.merged(spark.createDataFrame([("b", 2), ("c", 2)], table.schema))
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 2), ("c", 2)]
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
