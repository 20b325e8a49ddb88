"""Physical plans: no Python evaluation, pushed-down scans, few shuffles."""

import os

import pytest

from sentiflow.plans import count_files, exports, feed, labelled


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def clean_lines(spark, sf):
    return exports.cleaned_export_lines(spark.read.parquet(f"{sf}/export_lines.parquet"))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [clean_lines, labelled.parse_labelled, labelled.count_preview, count_files.files_word_polarity,
     count_files.lookup_words, feed.feed_word_counts, feed.feed_polarity_share, feed.tokenize_posts],
)
def test_no_python_in_plan(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_is_one_stage(spark, sf):
    assert "Exchange" not in _plan(clean_lines(spark, sf))


def test_count_has_one_hash_shuffle(spark, sf):
    plan = _plan(labelled.labelled_counts(spark.read.parquet(f"{sf}/labelled_lines.parquet")))
    assert plan.count("Exchange hashpartitioning") == 1 and "PartialCount" not in plan
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(labelled.parse_labelled(spark, sf))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    plan = _plan(feed.feed_word_counts(spark, sf))
    assert "group_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_single_word_lookup_filters_before_shuffle(spark, sf):
    plan = _plan(count_files.lookup_best(spark, sf))
    before_exchange = plan.split("Exchange")[-1]
    assert "best" in before_exchange
