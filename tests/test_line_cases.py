"""Hand-traced line cases for cleaning, parsing, tokens and count rows."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.text import STOP_WORDS, word_array
from sentiflow.operators import cleaning as CL
from sentiflow.operators import polarity as P
from sentiflow.operators import records as R

# Raw export lines and labelled lines below are made up for the test, dirty on purpose.
CLEANING_CASES = [
    ("group_id,topic_name,sentiment,text", "sentiment,text"),
    ("1,Game,Positive,I love it", "Positive,I love it"),
    ('2,Game,Negative,"bad, very bad"', "Negative,bad  very bad"),
    ('3,Game,Positive,"a ""great, fun"" game"', "Positive,a great  fun game"),
    ("4,Game,Neutral,okay", None),
    ("5,Game,Irrelevant,spam", None),
    ("6,Game,Positive,Net Neutrality wins", None),
    ("7,Game,neutral,okay", "neutral,okay"),
    ("8,Game,Positive", None),
    ("9,Game,Positive,", "Positive,"),
    ("10,Game,Negative,slow,buggy,bad", "Negative,slow,buggy,bad"),
    ('11,"Game, Two",Positive,best game', "Positive,best game"),
    ('12,Game,Negative,"open, never closed', "Negative,open  never closed"),
    ('13,"Game,Positive,lost', None),
    ("", None),
    ('14,Game,Positive,Neu""tral ground', "Positive,Neutral ground"),
]

PARSING_CASES = [
    ("sentiment,text", None),
    (" SENTIMENT,TEXT ", None),
    ("Positive,Best game, best FUN!", ("Positive", "Best game, best FUN!")),
    ("Negative worst game, ever", ("Negative", "worst game, ever")),
    ("positive\tbest", ("positive", "best")),
    ("  Positive , fun ", ("Positive", "fun")),
    ("Positive,", ("Positive", "")),
    ("Positive", None),
    ("Positive  \t", None),
    ("Neutral,fine", None),
    ('"Positive",fun', None),
    ("Positively great", None),
    ("1,Game,Positive,fun", None),
    ("", None),
    ("Positive\xa0fun", None),
    ("\x01Positive\x01 fun\x01", ("Positive", "fun")),
    ("Positive\x01fun", None),
    ("\ufeffPositive,fun", None),
    ("Positive,a\u2028b", ("Positive", "a\u2028b")),
    ("Positive\x0bfun", ("Positive", "fun")),
    ("NEGATIVE,bad", ("NEGATIVE", "bad")),
    ("Positive , ", ("Positive", "")),
]

TOKEN_CASES = [
    ("Don't stop!", ["don", "t", "stop"]),
    ("gr8 ps5 2020", ["gr", "ps"]),
    ("@Bob #Win https://t.co/Ab1", ["bob", "win", "https", "t", "co", "ab"]),
    ("caf\xe9 na\xefve", ["caf", "na", "ve"]),
    ("\u0130stanbul", ["i", "stanbul"]),
    ("\u212aing", ["king"]),
    ("!!! 123", []),
    ("good good GOOD", ["good", "good", "good"]),
    ("", []),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, line string")


def test_cleaning_cases(spark):
    df = _lines(spark, [c[0] for c in CLEANING_CASES])
    got = {r.id: r.cleaned_line for r in CL.clean_lines(df).collect()}
    for i, (_, expected) in enumerate(CLEANING_CASES):
        assert got.get(i) == expected, CLEANING_CASES[i]


def test_reject_reasons_partition_lines(spark):
    df = _lines(spark, [c[0] for c in CLEANING_CASES])
    kept = {r.id for r in CL.clean_lines(df).collect()}
    rejected = {r.id: r.reason for r in CL.export_line_rejects(df).collect()}
    assert kept.isdisjoint(rejected) and kept | set(rejected) == set(range(len(CLEANING_CASES)))
    assert rejected[4] == "marker" and rejected[7 + 1] == "short"


def test_parsing_cases(spark):
    df = _lines(spark, [c[0] for c in PARSING_CASES])
    got = {r.id: (r.sentiment, r.text) for r in R.parse_labelled(df).collect()}
    for i, (_, expected) in enumerate(PARSING_CASES):
        assert got.get(i) == expected, PARSING_CASES[i]


def test_labelled_reject_reasons(spark):
    df = _lines(spark, ["", "  \t", " Sentiment,Text", "Neutral,x", "Positive,x"])
    got = {r.id: r.reason for r in R.labelled_line_rejects(df).collect()}
    assert got == {0: "blank", 1: "blank", 2: "header", 3: "unparsed"}


def test_header_with_byte_order_mark_is_kept(spark):
    df = _lines(spark, ["\ufeffsentiment,text", "sentiment,text "])
    assert [r.id for r in R.drop_header_lines(df).collect()] == [0]


def test_token_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id int, text string")
    got = {r.id: r.w for r in df.select("id", word_array("text").alias("w")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_stop_words():
    assert len(STOP_WORDS) == 160 == len(set(STOP_WORDS))
    assert {"no", "nor", "not", "cannot", "without"} <= set(STOP_WORDS)
    assert not {"could", "would", "ought"} & set(STOP_WORDS)


# A made-up count file with malformed rows on purpose.
DIRTY_COUNT_FILE = [
    "sentiment,word,count",
    "Positive,best,3",
    " POSITIVE , Best , 2",
    "Negative,best,1",
    "Neutral,best,9",
    "Neutral,meh,4",
    "Positive,fun",
    "Positive,fun,1,2",
    "Positive,fun,1.0",
    '"Negative","slow","7"',
    "Positive,odd,1",
    "Negative,odd,31",
    "",
    "Positive,x,+7",
    "Positive,x,-3",
    'Positive,"a,b",3',
]


@pytest.fixture
def dirty_polarity(spark):
    return P.word_polarity(P.valid_count_rows(_lines(spark, DIRTY_COUNT_FILE)))


@pytest.mark.parametrize(
    "word,expected",
    [
        (" BEST ", ("best", 5, 1, "83.33", "16.67")),
        ("slow", ("slow", 0, 7, "0.00", "100.00")),
        ("odd", ("odd", 1, 31, "3.12", "96.88")),
        ("meh", None),
        ("fun", None),
        ("word", None),
        ("", None),
        ("x", ("x", 4, 0, "100.00", "0.00")),
        ("a,b", ("a,b", 3, 0, "100.00", "0.00")),
    ],
)
def test_lookup_cases(dirty_polarity, word, expected):
    rows = P.lookup_word(dirty_polarity, word).collect()
    if expected is None:
        assert rows == []
    else:
        (r,) = rows
        assert (r.word, r.positive_count, r.negative_count, r.positive_share, r.negative_share) == expected


def test_count_row_reasons(spark):
    df = _lines(spark, DIRTY_COUNT_FILE)
    reasons = {r.id: r.reason for r in P.count_line_quarantine(df).collect()}
    assert reasons == {0: "bad_count", 6: "field_count", 7: "field_count", 8: "bad_count", 12: "field_count"}
    valid = {r.id for r in P.valid_count_rows(df).collect()}
    assert valid.isdisjoint(reasons) and len(valid) + len(reasons) == len(DIRTY_COUNT_FILE)


def test_published_share(spark):
    df = spark.createDataFrame([("best", 350355, 211)], "word string, positive_count long, negative_count long")
    r = P.polarity_share(df).first()
    assert (r.positive_share, r.negative_share) == ("99.94", "0.06")


def test_shares_have_no_grouping_separator(spark):
    df = spark.createDataFrame([("w", 5000, -4990)], "word string, positive_count long, negative_count long")
    r = P.polarity_share(df).first()
    assert r.positive_share == "50000.00" and r.negative_share == "-49900.00"


def test_lookup_words_one_row_per_request(spark, dirty_polarity):
    req = spark.createDataFrame(
        [(1, "Best"), (2, None), (3, ""), (4, "best"), (5, "don't"), (6, "\u3000ODD\t")], "request_id int, word string"
    )
    got = {r.request_id: (r.query_word, r.found, r.positive_count) for r in P.lookup_words(req, dirty_polarity).collect()}
    assert got == {
        1: ("best", True, 5),
        2: (None, False, None),
        3: ("", False, None),
        4: ("best", True, 5),
        5: ("don't", False, None),
        6: ("odd", True, 1),
    }


def test_flattened_is_identity_without_quotes(spark):
    df = _lines(spark, ["a,b,c", 'x"y,z"w'])
    got = [r.f for r in df.select(CL.flattened("line").alias("f")).orderBy("id").collect()]
    assert got == ["a,b,c", "xy z" + "w"]


def test_trim_helpers(spark):
    from sentiflow.functions.text import java_trim, unicode_strip

    df = spark.createDataFrame([("\x00\t x \x1f",), ("\u3000\xa0y\u2028\x1c",)], "s string")
    got = df.select(java_trim("s").alias("j"), unicode_strip("s").alias("u")).collect()
    assert got[0].j == "x" and got[1].u == "y"
    assert got[1].j == "\u3000\xa0y\u2028"
    assert F is not None


def test_inventory_helpers(spark, tmp_out):
    import os

    from sentiflow.functions.text import normalize_text
    from sentiflow.operators.counts import top_words
    from sentiflow.sources.files import read_raw_lines, read_word_counts, write_cleaned, write_word_counts

    df = spark.createDataFrame([("Don't STOP, caf\xe9!",)], "t string")
    assert df.select(normalize_text("t").alias("n")).first().n == "don t stop  caf  "
    norm = P.normalize_count_keys(spark.createDataFrame([(" POSITIVE\t", "\u3000Best ")], "sentiment string, word string"))
    assert tuple(norm.first()) == ("positive", "best")

    raw = os.path.join(tmp_out, "raw")
    spark.createDataFrame([("1,G,Positive,good",), ("2,G,Neutral,x",)], "line string").write.text(raw)
    cleaned = CL.clean_lines(read_raw_lines(spark, raw))
    write_cleaned(cleaned, os.path.join(tmp_out, "clean"))
    assert [r.value for r in spark.read.text(os.path.join(tmp_out, "clean")).collect()] == ["Positive,good"]

    ranked = spark.createDataFrame([("Positive", "good", 2, 1), ("Negative", "bad", 1, 2)], "sentiment string, word string, word_count long, position long")
    write_word_counts(ranked, os.path.join(tmp_out, "counts"))
    back = sorted(tuple(r) for r in read_word_counts(spark, os.path.join(tmp_out, "counts")).collect())
    assert back == [("negative", "bad", 1), ("positive", "good", 2)]
    assert [r.word for r in top_words(ranked.drop("position"), 1).orderBy("sentiment").collect()] == ["bad", "good"]


def test_suggestions_for_unanswered_requests(spark, dirty_polarity):
    req = spark.createDataFrame(
        [(1, "Best odd"), (2, "best"), (3, "slow-ish"), (4, None), (5, "meh")], "request_id int, word string"
    )
    got = sorted(
        (r.request_id, r.position, r.token, r.positive_count)
        for r in P.suggest_words(P.lookup_words(req, dirty_polarity), dirty_polarity).collect()
    )
    assert got == [(1, 0, "best", 5), (1, 1, "odd", 1), (3, 0, "slow", 0)]
