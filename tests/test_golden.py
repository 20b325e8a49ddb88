"""The three steps chained through real files: clean, count, look up."""

import os

from pyspark.sql import functions as F

from sentiflow.operators import cleaning as CL
from sentiflow.operators import polarity as P
from sentiflow.plans.labelled import labelled_word_counts
from sentiflow.sources.files import read_count_file, read_lines, write_count_file, write_lines

# A made-up raw export for the test.
RAW = [
    "group_id,topic_name,sentiment,text",
    '1,Game,Positive,"Best game, best fun!"',
    "2,Game,Negative,\"Worst game, don't buy\"",
    "3,Game,Neutral,It is a game",
    "4,Game,Positive,Net Neutrality is the best",
    '5,"Game, Two",Negative,not the best,so buggy',
    "6,Game,positive,BEST",
    "7,Game,Positive",
    "8,Game,Positive,",
]

CLEANED = {
    "sentiment,text",
    "Positive,Best game  best fun!",
    "Negative,Worst game  don't buy",
    "Negative,not the best,so buggy",
    "positive,BEST",
    "Positive,",
}

COUNTS_IN_ORDER = [
    "Positive,best,2",
    "Positive,fun,1",
    "Positive,game,1",
    "positive,best,1",
    "Negative,best,1",
    "Negative,buggy,1",
    "Negative,buy,1",
    "Negative,game,1",
    "Negative,worst,1",
]


def _write_raw(spark, path):
    spark.createDataFrame([(line,) for line in RAW], "line string").coalesce(1).write.text(path)


def test_golden_run(spark, tmp_out):
    raw_path, clean_path, counts_path = (os.path.join(tmp_out, p) for p in ("raw", "clean", "counts"))
    _write_raw(spark, raw_path)

    cleaned = CL.clean_lines(read_lines(spark, raw_path))
    write_lines(cleaned, clean_path, "cleaned_line")
    assert {r.line for r in read_lines(spark, clean_path).collect()} == CLEANED

    ranked = labelled_word_counts(read_lines(spark, clean_path))
    write_count_file(ranked, counts_path)
    assert [r.line for r in spark.read.text(counts_path).withColumnRenamed("value", "line").collect()] == COUNTS_IN_ORDER

    shares = P.word_polarity(P.valid_count_rows(read_count_file(spark, counts_path)))
    got = {r.word: (r.positive_count, r.negative_count, r.positive_share, r.negative_share) for r in shares.collect()}
    assert got["best"] == (3, 1, "75.00", "25.00")
    assert got["game"] == (1, 1, "50.00", "50.00")
    assert got["fun"] == (1, 0, "100.00", "0.00")
    assert P.lookup_word(shares, "the").count() == 0
    assert P.lookup_word(shares, "don't").count() == 0


def test_writers_replace_earlier_output(spark, tmp_out):
    path = os.path.join(tmp_out, "lines")
    write_lines(spark.createDataFrame([("a",), ("b",)], "line string"), path)
    write_lines(spark.createDataFrame([("c",)], "line string"), path)
    assert [r.line for r in read_lines(spark, path).collect()] == ["c"]


def test_empty_input(spark, tmp_out):
    empty = spark.createDataFrame([], "line string")
    ranked = labelled_word_counts(empty)
    assert ranked.count() == 0
    write_count_file(ranked, os.path.join(tmp_out, "counts"))
    assert read_count_file(spark, os.path.join(tmp_out, "counts")).count() == 0
    from sentiflow.operators.counts import preview

    assert preview(ranked.drop("position")).count() == 0


def test_count_file_order_spans_part_files(spark, tmp_out):
    rows = [("Positive", f"w{i:04d}", i % 17 + 1) for i in range(500)] + [("Negative", f"n{i:03d}", 3) for i in range(200)]
    counts = spark.createDataFrame(rows, "sentiment string, word string, word_count long").repartition(7)
    from sentiflow.operators.counts import report_order

    ranked = report_order(counts)
    path = os.path.join(tmp_out, "counts")
    write_count_file(ranked, path)
    lines = [r.value for r in spark.read.text(sorted(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-"))).collect()]
    expected = [f"{s},{w},{c}" for s, w, c in sorted(rows, key=lambda r: (0 if r[0] == "Positive" else 1, r[0], -r[2], r[1]))]
    assert lines == expected
    assert sorted(r.position for r in ranked.collect()) == list(range(1, 701))
    assert F is not None
