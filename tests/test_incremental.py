"""Day-by-day merging equals one batch, survives stops and ignores reruns."""

import datetime as dt

import pytest

from sentiflow.plans.incremental import IncrementalCounts, day_range, ingest_days

SCHEMA = (
    "tweet_id bigint, group_id bigint, topic_name string, sentiment string, text string, "
    "posted_at timestamp, ingested_at timestamp"
)


def _feed(spark):
    # Made-up deliveries: a re-delivery with edited text, a copy, a label change and a null row.
    t = dt.datetime
    rows = [
        (1, 1, "g", "Positive", "good game good", t(2026, 1, 5, 9), t(2026, 1, 5, 10)),
        (2, 1, "g", "Negative", "bad game", t(2026, 1, 5, 9), t(2026, 1, 5, 11)),
        (2, 1, "g", "Negative", "bad game", t(2026, 1, 5, 9), t(2026, 1, 5, 11)),
        (3, 2, "g", " neutral", "fine game", t(2026, 1, 5, 12), t(2026, 1, 5, 13)),
        (1, 1, "g", "Positive", "good game good edited", t(2026, 1, 5, 9), t(2026, 1, 6, 8)),
        (2, 1, "g", "Neutral", "bad game", t(2026, 1, 5, 9), t(2026, 1, 6, 9)),
        (3, 2, "g", "POSITIVE ", "fine fine", t(2026, 1, 5, 12), t(2026, 1, 7, 1)),
        (4, 3, "g", None, None, None, t(2026, 1, 7, 2)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _final(rows):
    return {(r.sentiment, r.word): r.word_count for r in rows}


EXPECTED = {("positive", "good"): 2, ("positive", "game"): 1, ("positive", "edited"): 1, ("positive", "fine"): 2}


def test_merge_by_day_matches_expected(spark, tmp_out):
    feed = _feed(spark)
    state = IncrementalCounts(spark, tmp_out)
    for day in ingest_days(feed):
        assert state.merge(day, feed.filter(day_range(day)))
    assert _final(state.counts().collect()) == EXPECTED


def test_rerun_and_resume(spark, tmp_out):
    feed = _feed(spark)
    days = ingest_days(feed)
    first = IncrementalCounts(spark, tmp_out)
    first.merge(days[0], feed.filter(day_range(days[0])))
    after_first = _final(first.counts().collect())
    assert after_first == {("positive", "good"): 2, ("positive", "game"): 1, ("negative", "bad"): 1, ("negative", "game"): 1}
    assert not first.merge(days[0], feed.filter(day_range(days[0])))
    resumed = IncrementalCounts(spark, tmp_out)
    assert resumed.merged_days() == [days[0]]
    for day in days:
        resumed.merge(day, feed.filter(day_range(day)))
    assert _final(resumed.counts().collect()) == EXPECTED


def test_day_out_of_order_is_refused(spark, tmp_out):
    feed = _feed(spark)
    days = ingest_days(feed)
    state = IncrementalCounts(spark, tmp_out)
    for day in (days[0], days[2]):
        state.merge(day, feed.filter(day_range(day)))
    with pytest.raises(ValueError):
        state.merge(days[1], feed.filter(day_range(days[1])))
    assert state.merged_days() == [days[0], days[2]]


def test_backlog_is_merged_in_one_pass_over_earlier_days(spark, tmp_out, monkeypatch):
    feed = _feed(spark)
    days = ingest_days(feed)
    IncrementalCounts(spark, tmp_out).merge(days[0], feed.filter(day_range(days[0])))
    searches, search = [], IncrementalCounts.deliveries_of
    monkeypatch.setattr(IncrementalCounts, "deliveries_of", lambda self, posts: searches.append(1) or search(self, posts))
    state = IncrementalCounts(spark, tmp_out)
    state.merge_all(feed)
    assert state.merged_days() == days and len(searches) == 1
    assert _final(state.counts().collect()) == EXPECTED
    IncrementalCounts(spark, tmp_out).merge_all(feed)
    assert len(searches) == 1
    assert _final(IncrementalCounts(spark, tmp_out).counts().collect()) == EXPECTED
