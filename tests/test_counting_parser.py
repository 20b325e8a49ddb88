"""The counting parser yields the same words as the full record parser."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sentiflow.operators import counts as C
from sentiflow.operators import records as R
from test_line_cases import PARSING_CASES

# Made-up fragments from which dirty labelled lines are generated.
PIECES = [
    "Positive", "positive", "NEGATIVE", "Negative", "neutral", "Positively", '"Positive"', "sentiment,text",
    ",", " ", "\t", "\x0b", "\x01", "\xa0", "\u2028", "\ufeff", "good", "Game", "don't", "caf\xe9", "\u212aing", "\u0130yi",
    "", "  ", ", ", "\x1f",
]


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def _both(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string")
    full = C.count_words(C.content_words(R.parse_labelled(df.select("line"))))
    fast = C.count_words(C.content_words(R.counting_records(df.select("line"))))
    return _counts(full), _counts(fast)


def test_parsing_cases(spark):
    full, fast = _both(spark, [c[0] for c in PARSING_CASES] + ["Positive good,game", "Negative\t\tbad  worse ", "positive,"])
    assert full == fast and full


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=1, max_size=8).map("".join), min_size=1, max_size=40))
def test_generated_lines(spark, lines):
    full, fast = _both(spark, lines)
    assert full == fast
