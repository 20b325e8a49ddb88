"""The sentiment classifiers on made-up posts whose words give their label away."""

import datetime as dt
import random

import pytest

from sentiflow.plans import bayes

GOOD, BAD, PLAIN = ["lovely", "superb", "joyful"], ["awful", "broken", "dreadful"], ["match", "server", "patch", "level"]
DAY = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up feed: 300 polar posts, some delivered twice, and posts without a polar label or a text."""
    rng = random.Random(1)
    rows = []
    for i in range(300):
        positive = i // 10 % 2 == 0
        text = " ".join([rng.choice(GOOD if positive else BAD), *rng.sample(PLAIN, 2)])
        rows.append((i, " Positive" if positive else "NEGATIVE", text, DAY))
        if i % 7 == 0:
            rows.append((i, "Neutral", "earlier delivery", DAY - dt.timedelta(hours=1)))
    rows += [(300, "Neutral", "lovely superb match", DAY), (301, None, "awful broken patch", DAY), (302, "Positive", None, DAY)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "tweet_id long, sentiment string, text string, ingested_at timestamp").write.parquet(f"{folder}/tweet_feed.parquet")
    counts = [f"Positive,{word},9" for word in GOOD] + [f"Negative,{word},9" for word in BAD[:2]]
    spark.createDataFrame(list(enumerate(counts)), "line_id int, line string").write.parquet(f"{folder}/count_lines.parquet")
    return folder


def test_logistic_scores_every_current_post(spark, tables):
    got = {r.tweet_id: r for r in bayes.logistic_sentiment_classifier(spark, tables).collect()}
    assert sorted(got) == list(range(303))
    assert all(got[i].predicted == got[i].sentiment == ("positive" if i // 10 % 2 == 0 else "negative") for i in range(300))
    assert all(0 <= r.p_positive <= 1 and (r.p_positive > 0.5) == (r.predicted == "positive") for r in got.values())
    assert (got[300].sentiment, got[300].predicted) == ("neutral", "positive")
    assert (got[301].sentiment, got[301].predicted) == (None, "negative")


def test_quality_report_has_a_row_for_each_method(spark, tables):
    got = {r.method: r for r in bayes.classifier_quality_report(spark, tables).collect()}
    assert set(got) == {"naive_bayes", "logistic", "lexicon"}
    for method in ("naive_bayes", "logistic"):
        assert (got[method].n_posts, got[method].n_predicted) == (30, 30)
        assert got[method].accuracy == got[method].precision == got[method].recall == 1
    # The lexicon lacks one of the negative words.
    unknown = sum("dreadful" in r.text for r in spark.read.parquet(f"{tables}/tweet_feed.parquet").where("tweet_id % 10 = 0 and sentiment = 'NEGATIVE'").collect())
    assert unknown and got["lexicon"].n_posts == 30 and got["lexicon"].n_predicted == 30 - unknown
    assert got["lexicon"].accuracy == pytest.approx(1 - unknown / 30)


def test_common_word_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    posts = spark.range(20_000).selectExpr("id as tweet_id", "if(id % 2 = 0, 'positive', 'negative') as sentiment", "concat('match word', id % 50) as text")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        scored = bayes.naive_bayes_scores(posts, posts)
        assert len(scored.collect()) == 20_000
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
