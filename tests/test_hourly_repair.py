"""Correcting live hourly counts."""

import datetime as dt

from sentiflow.plans.hourly_repair import hourly_count_repair


def test_repair_runs_once(spark, tmp_path):
    noon = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    late, soon = noon + dt.timedelta(hours=3), noon + dt.timedelta(minutes=1)
    # Made-up deliveries: one on time and edited later, one too late for the live counts.
    rows = [(1, 1, "t", "Positive", "good game", noon, soon), (1, 1, "t", "Positive", "bad game", noon, late), (2, 2, "t", "Negative", "game", noon, late)]
    schema = "tweet_id long, group_id long, topic_name string, sentiment string, text string, posted_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "tweet_feed.parquet"))
    run = lambda: {(r.sentiment, r.word, r.live_count, r.final_count, r.change) for r in hourly_count_repair(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert run() == {("positive", "good", 1, 0, -1), ("positive", "bad", 0, 1, 1), ("negative", "game", 0, 1, 1)}
    assert run() == set()
