"""Line de-duplication against a comparison of all line pairs."""

import random

from pyspark.sql import functions as F

from sentiflow.llm.line_dedup import drop_repeated_lines


def edits(a, b):
    """Word edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(rows, min_words=5):
    lines = [(doc, n, line) for doc, text in rows if text is not None for n, line in enumerate(text.split("\n"))]
    lines.sort(key=lambda x: x[:2])
    gone = set()
    for k, (doc, n, line) in enumerate(lines):
        words = line.split(" ")
        near = len(words) >= min_words and any(edits(words, e[2].split(" ")) <= 1 for e in lines[:k] if e[2].strip() and len(e[2].split(" ")) >= min_words)
        if line.strip() and (near or any(line == e[2] for e in lines[:k])):
            gone.add((doc, n))
    return {doc: None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (doc, n) not in gone) for doc, text in rows}


def test_matches_comparison_of_all_pairs(documents):
    rng = random.Random(5)
    seeds = [[rng.choice("abcdefgh") for _ in range(rng.choice([4, 5, 6, 7, 8, 9, 15, 16, 17, 70, 130]))] for _ in range(25)]
    rows = []
    for doc in range(60):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = list(rng.choice(seeds))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 1)] = [rng.choice("xyz")] * rng.randint(0, 1)
            lines.append(" ".join(words))
        rows.append((doc, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "short line\nshort line")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == expected(rows)


def test_lines_of_any_length_can_be_compared(documents):
    rng = random.Random(6)
    lines = [" ".join(rng.choice("abcdefghijklmnop") for _ in range(rng.choice([2, 3, 3, 4, 4, 5]))) for _ in range(60)] + ["q", "r", "q r s t", "q r"]
    rows = [(n, line) for n, line in enumerate(lines)]
    for min_words in (1, 2, 3):
        assert {r.doc_id: r.text for r in drop_repeated_lines(documents(rows), min_words=min_words).collect()} == expected(rows, min_words)


def test_short_lines_go_only_if_equal(documents):
    rows = [(1, "Contents\n\none two three\n速い茶色の狐が怠け者の犬を飛び越える"), (2, "Contents\n\none two four\n速い茶色の狐が怠け者の犬を飛び越える"), (3, "one two three\nContents")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\none two four", 2), 3: ("", 2)}


def test_odd_rows(spark, documents):
    rows = [(1, "one two three four five"), (1, "one two three four five"), (None, "one two three four five"), (2, "one two three four five\nand more"), (3, None)]
    df = drop_repeated_lines(documents(rows).selectExpr("*", "'x' as lines_removed", "7 as line_no", "8 as doc"))
    got = sorted(((r.doc_id, r.text, r.lines_removed, r.doc) for r in df.collect()), key=str)
    assert got == sorted([(1, rows[0][1], 0, 8), (1, rows[0][1], 0, 8), (None, rows[0][1], 0, 8), (2, "and more", 1, 8), (3, None, 0, 8)], key=str)
    assert drop_repeated_lines(documents([])).count() == 0


def test_unchanged_documents_are_not_shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.range(0, 400, 1, 4).selectExpr("id as doc_id", "if(id % 40 = 0, 'the same line', concat('line ', id)) as text")
        rows = drop_repeated_lines(docs).select("doc_id", "lines_removed", F.spark_partition_id().alias("place")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in rows) == list(range(400)) and {r.doc_id for r in rows if r.lines_removed} == set(range(40, 400, 40))
    places = {(r.doc_id // 100, r.place) for r in rows if not r.lines_removed}
    assert len(places) == len({place for _, place in places}) == 4
