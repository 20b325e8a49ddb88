"""Identifies a text's language with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm import batches

SIZES = (1, 2, 3)
BITS = 16

#: Answer for texts without letters.
UNDETERMINED = "und"


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, n-gram buckets, row offsets into them) for slices of whole texts."""
    for first, raw, offsets in batches.slices(pc.utf8_lower(texts)):
        points, at = batches.characters(raw, offsets)
        parts = [[values[a : max(a, b - size + 1)] for a, b in zip(at[:-1], at[1:], strict=True)] for size in SIZES for values in [batches.char_ngrams(points, size, BITS)]]
        rows = [part for row in zip(*parts, strict=True) for part in row]
        sizes = np.array([len(part) for part in rows]).reshape(-1, len(SIZES)).sum(axis=1)
        yield first, np.concatenate(rows), np.concatenate([[0], np.cumsum(sizes)])


def _count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a task's texts by language."""
    totals: dict[str, np.ndarray] = {}
    for batch in rows:
        languages = np.array(batch.column(batch.schema.get_field_index("lang")).to_pylist(), dtype=object)
        for first, grams, offsets in _grams(batches.column(batch, "text")):
            owner = np.repeat(languages[first : first + len(offsets) - 1], np.diff(offsets))
            for language in set(languages[first : first + len(offsets) - 1]):
                total = totals.setdefault(language, np.zeros(1 << BITS, dtype=np.int64))
                total += np.bincount(grams[owner == language], minlength=len(total))
    for language, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "uses"])


def fit_languages(docs: DataFrame, smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix of their n-gram log-probabilities, from all rows of ``docs`` (text, lang).

    Rows without a text or a language are left out. The matrix has a row for
    each bucket and a column for each language.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(_count, "lang string, bucket long, uses long").groupBy("lang", "bucket").agg(F.sum("uses").alias("uses")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(languages)), smoothing)
    table[counts["bucket"].to_numpy(dtype=np.int64), np.searchsorted(languages, counts["lang"].to_numpy(dtype=str))] += counts["uses"].to_numpy(dtype=np.float64)
    return languages, (np.log(table) - np.log(table.sum(axis=0))).astype(np.float32)


def language(docs: DataFrame, model: tuple[list[str], np.ndarray], text: Column | str = "text") -> Column:
    """Struct of ``lang`` and ``score``, the language's probability given the whole text.

    Texts that are null or have no letters are ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, table = sent.value
        names = np.array([*languages, UNDETERMINED], dtype=object)
        for column in columns:
            texts = column.cast(pa.large_string()).fill_null("")
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            for first, grams, offsets in _grams(texts):
                rows = np.flatnonzero(lettered[first : first + len(offsets) - 1])
                if not len(rows) or not languages:
                    continue
                logs = np.add.reduceat(table[grams], offsets[rows], axis=0, dtype=np.float64) if len(rows) == len(offsets) - 1 else np.array([table[grams[offsets[r] : offsets[r + 1]]].sum(axis=0, dtype=np.float64) for r in rows])
                best[first + rows] = logs.argmax(axis=1)
                score[first + rows] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return identify(text)
