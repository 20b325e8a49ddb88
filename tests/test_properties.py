"""Properties of the counting and polarity jobs on the project's tables."""

import os

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import counts as C
from sentiflow.operators import polarity as P
from sentiflow.operators import records as R
from sentiflow.plans import count_files, exports, feed, labelled


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_and_txt_forms_count_the_same(spark, sf):
    records = R.parse_labelled(spark.read.parquet(f"{sf}/labelled_lines.parquet"))
    csv_lines = records.select(F.concat_ws(",", "sentiment", "text").alias("line"))
    txt_lines = records.select(F.concat_ws("\t", "sentiment", "text").alias("line"))
    nonempty = txt_lines.filter(F.length(R.record_text("line")) > 0)
    assert _rows(labelled.labelled_counts(csv_lines)) == _rows(labelled.labelled_counts(nonempty))


def test_doubling_input_doubles_counts(spark, sf):
    lines = spark.read.parquet(f"{sf}/labelled_lines.parquet")
    once = {(s, w): n for s, w, n in _rows(labelled.labelled_counts(lines))}
    twice = {(s, w): n for s, w, n in _rows(labelled.labelled_counts(lines.unionByName(lines)))}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_partitioning_changes_nothing(spark, sf):
    lines = spark.read.parquet(f"{sf}/labelled_lines.parquet")
    a = _rows(labelled.labelled_word_counts(lines.repartition(1)))
    b = _rows(labelled.labelled_word_counts(lines.repartition(13)))
    assert a == b


def test_positions_are_a_permutation(spark, sf):
    ranked = labelled.labelled_word_counts(spark.read.parquet(f"{sf}/labelled_lines.parquet"))
    positions = [r.position for r in ranked.select("position").collect()]
    assert sorted(positions) == list(range(1, len(positions) + 1))


def test_counts_sum_to_kept_tokens(spark, sf):
    lines = spark.read.parquet(f"{sf}/labelled_lines.parquet")
    tokens = C.content_words(R.parse_labelled(lines)).count()
    total = labelled.labelled_counts(lines).agg(F.sum("word_count")).first()[0]
    assert tokens == total


def test_every_line_parsed_or_rejected(spark, sf):
    lines = spark.read.parquet(f"{sf}/labelled_lines.parquet")
    parsed = {r.line_id for r in R.parse_labelled(lines).select("line_id").collect()}
    rejected = {r.line_id for r in R.labelled_line_rejects(lines).select("line_id").collect()}
    assert parsed.isdisjoint(rejected) and len(parsed) + len(rejected) == lines.count()


def test_every_export_line_kept_or_rejected(spark, sf):
    kept = {r.line_id for r in exports.clean_corpus(spark, sf).select("line_id").collect()}
    rejected = {r.line_id for r in exports.export_line_rejects(spark, sf).select("line_id").collect()}
    assert kept.isdisjoint(rejected) and len(kept) + len(rejected) == spark.read.parquet(f"{sf}/export_lines.parquet").count()


def test_every_count_line_valid_or_quarantined(spark, sf):
    valid = {r.line_id for r in count_files.valid_count_rows(spark, sf).collect()}
    bad = {r.line_id for r in count_files.count_line_quarantine(spark, sf).collect()}
    assert valid.isdisjoint(bad) and len(valid) + len(bad) == spark.read.parquet(f"{sf}/count_lines.parquet").count()


def test_feed_count_file_round_trips_to_polarity(spark, sf, tmp_out):
    lines = feed.feed_to_count_file(spark, sf, output_dir=tmp_out)
    again = P.word_polarity(P.valid_count_rows(lines))
    assert _rows(again) == _rows(feed.feed_polarity_share(spark, sf))
    written = spark.read.text(os.path.join(tmp_out, "word_counts")).withColumnRenamed("value", "line")
    assert _rows(P.word_polarity(P.valid_count_rows(written))) == _rows(again)


def test_audit_laws(spark, sf):
    audit = labelled.labelled_file_audit(spark, sf).collect()
    for r in audit:
        assert r.n_lines == r.n_records + r.n_blank + r.n_header + r.n_unparsed
    total_words = labelled.labelled_counts(spark.read.parquet(f"{sf}/labelled_lines.parquet")).agg(F.sum("word_count")).first()[0]
    assert sum(r.n_words for r in audit) == total_words
    for r in exports.export_file_audit(spark, sf).collect():
        assert r.n_lines == r.n_kept + r.n_marker + r.n_short


def test_merged_labels_sum_spellings(spark, sf):
    merged = {(s, w): n for s, w, n in _rows(labelled.merged_label_word_counts(spark, sf))}
    spelled = labelled.labelled_counts(spark.read.parquet(f"{sf}/labelled_lines.parquet"))
    summed = spelled.groupBy(F.lower("sentiment").alias("s"), "word").agg(F.sum("word_count").alias("n"))
    assert merged == {(r.s, r.word): r.n for r in summed.collect()}


def test_lookup_laws(spark, sf):
    answers = count_files.lookup_words(spark, sf).collect()
    assert len(answers) == spark.read.parquet(f"{sf}/lookup_requests.parquet").count()
    for r in answers:
        if r.found:
            assert r.query_word and r.positive_count + r.negative_count != 0
        else:
            assert r.positive_count is None and r.positive_share is None


def test_merged_count_file_keeps_polarity(spark, sf, tmp_out):
    count_files.count_file_merge(spark, sf, output_dir=tmp_out)
    merged = spark.read.text(os.path.join(tmp_out, "word_counts")).withColumnRenamed("value", "line")
    assert _rows(P.word_polarity(P.valid_count_rows(merged))) == _rows(count_files.files_word_polarity(spark, sf))


def test_adjusted_share_is_fifty_for_equal_rates(spark):
    from sentiflow.plans import feed as FP

    pivot = spark.createDataFrame([("a", 2, 1), ("b", 4, 2), ("c", 0, 0)], "word string, positive_count long, negative_count long")
    original = FP.feed_pivot_polarity
    FP.feed_pivot_polarity = lambda spark, tables_dir: pivot
    try:
        got = {r.word: r.adjusted_positive_pct for r in FP.class_adjusted_polarity(spark, "unused").collect()}
    finally:
        FP.feed_pivot_polarity = original
    assert abs(got["a"] - 50) < 1e-9 and abs(got["b"] - 50) < 1e-9 and got["c"] is None
