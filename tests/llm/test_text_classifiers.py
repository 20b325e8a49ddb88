"""Learned text classifiers on made-up texts, measured on rows they did not learn from."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sentiflow.llm.language_id import fit_languages, language
from sentiflow.llm.quality import fails_rules, fit_quality, good_quality, text_counts
from sentiflow.llm.toxicity import fit_texts, fit_toxicity, toxicity


def sentence(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def labelled(spark, make, n=240):
    rng = random.Random(3)
    rows = [(i, make(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def accuracy(rows, score):
    scored = rows.select("label", score.alias("p")).collect()
    return sum((r.p >= 0.5) == bool(r.label) for r in scored) / len(scored)


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults stand for toxic words.
    rows = labelled(spark, lambda rng, bad: sentence(rng, "abcdefghij", 40) + (" zorkface " if bad else " ") + sentence(rng, "abcdefghij", 40))
    train, test = rows.where("doc_id % 4 != 0"), rows.where("doc_id % 4 = 0")
    weights = fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "label"))
    assert accuracy(test, toxicity(test, weights)) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x " * 200_000,)], "text string")
    assert all(0 <= r.p <= 1 for r in odd.select(toxicity(odd, weights).alias("p")).collect())


def test_toxic_words_that_share_only_their_beginning(spark):
    # Made-up insults that begin with the same seven letters; clean texts have words with the first and the last five of them.
    def text(rng, bad):
        start = ["zorkfac"] if bad else ["zorkf" + rng.choice("abd"), rng.choice("abd") + "rkfac"]
        words = sentence(rng, "abcdefghij", 300).split() + [x + sentence(rng, "abcdefghij", 1) for x in start]
        return " ".join(rng.sample(words, len(words)))

    rows = labelled(spark, text)
    train, test = rows.where("doc_id % 4 != 0"), rows.where("doc_id % 4 = 0")
    weights = fit_toxicity(train.select("doc_id", "text"), train.select("doc_id", "label"))
    assert accuracy(test, toxicity(test, weights)) > 0.9


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    weights = fit_toxicity(docs, spark.createDataFrame([(1, None)], "doc_id long, label int"))
    assert docs.select(toxicity(docs, weights).alias("p")).first().p < 0.01


def test_quality_on_held_out_rows(spark):
    rows = labelled(spark, lambda rng, good: sentence(rng, "abcdefghij", 60) if good else " ".join(w.upper() + "!!" for w in sentence(rng, "abcdefghij", 60).split()))
    train, test = rows.where("doc_id % 4 != 0"), rows.where("doc_id % 4 = 0")
    assert accuracy(test, good_quality(test, fit_quality(train.select("doc_id", "text"), train.select("doc_id", "label")))) > 0.95


def test_counts_match_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b c d e a b c d e", "x x x x x x x", "line one\nline one\n\n\nline two é\tü", "#a* $%& |<>"]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "#", "é ", "c d e f g "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]

    def counted(text):
        import re

        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", text_counts("text").alias("c"))
    rows = df.select("id", "c.*", fails_rules("c").alias("failed")).collect()
    assert [tuple(r)[1:6] for r in sorted(rows)] == [counted(t) for t in texts]
    assert all(r.failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)


def test_language_on_held_out_rows(spark):
    rng = random.Random(5)
    letters = {"one": "abcdeéf", "two": "defghü", "three": "hijklmß"}
    rows = [(i, sentence(rng, letters[x], 12), x) for i in range(60) for x in letters]
    df = spark.createDataFrame([*rows, (3, None, "one"), (3, "unknown", None)], "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id < 40"))
    assert model[0] == sorted(letters)
    got = df.where("doc_id >= 40").select("lang", language(df, model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in got) > 0.97 * len(got) and all(0 <= r.found.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !?",), ("abc",)], "text string")
    assert [r.lang for r in odd.select(language(odd, model).alias("x")).select(F.col("x.lang")).collect()][:3] == ["und"] * 3
    assert odd.select(language(odd, fit_languages(df.where("false"))).alias("x")).select("x.lang").distinct().collect()[0].lang == "und"


def test_toxicity_fit_takes_little_memory():
    rng = random.Random(5)
    texts = pa.array([sentence(rng, "abcdefgh", 400) for _ in range(400)], pa.large_string())
    tracemalloc.start()
    fit_texts(texts, np.arange(400) % 4 == 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
