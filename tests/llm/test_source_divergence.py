"""Distances between sources, against a plain count over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentiflow.llm import queries
from sentiflow.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(docs, least, top):
    """``docs`` are (lang, source, text) rows."""
    uses, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in docs):
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        uses[lang, source].update(terms)
        holding[lang].update(set(terms))
    rows = set()
    for lang in {lang for lang, _ in uses}:
        kept = [t for t, n in holding[lang].items() if n >= least]
        groups = {source: found for (other, source), found in uses.items() if other == lang}

        def shares(found):
            total = sum(found[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 2) // total for t in kept}

        p = {source: shares(found) for source, found in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for source in groups:
            pairs = {other: sum(apart(p[source][t], p[other][t]) for t in kept) for other in groups if other != source}
            terms = {t: apart(p[source][t], q[t]) for t in kept if groups[source][t] and p[source][t] > q[t]}
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                rows |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return rows


@pytest.fixture(scope="module")
def made_up():
    random = np.random.default_rng(7)
    words = [f"w{'abcdefghij'[k % 10]}{'xyzé'[k // 10 % 4]}{'QRS'[k // 40 % 3]}" for k in range(120)]
    rows = [(None, None, None), ("xx", "alone", "only one"), ("en", "a", ""), ("en", "silent", "123"), ("", "", "Ab aB AB ÀB àb")]
    for k in range(600):
        picked = np.minimum(random.zipf(1.3, random.integers(1, 60)) - 1 + k % 5, 119)
        rows.append((["en", "de", None][k % 3], ["a", "b", "c", None, "é"][min(k % 11, 4)], " ".join(words[w] for w in picked) + "!" * (k % 2)))
    return rows


@pytest.mark.parametrize("least", [1, 10, 10_000])
def test_matches_a_plain_count(spark, made_up, least):
    docs = spark.createDataFrame(made_up, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as uses").repartition(3)
    assert {tuple(r) for r in source_divergence(docs, least, 5).collect()} == plain_audit(made_up, least, 5)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_query_has_no_parameters_of_its_own(spark, made_up, tmp_path):
    spark.createDataFrame(made_up, "lang string, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.source_audit(spark, str(tmp_path))
    assert rows.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in rows.collect()} == plain_audit(made_up, 10, 10)
