"""Scores texts for toxicity with a linear classifier on character n-grams.

Toxic words often share only their beginning, which may look like other words
for several characters, so n-grams of up to nine characters are needed. Nearly
all of them say nothing and would drown the others in the fit. Therefore only
the n-grams that are most clearly over-represented in toxic documents are kept.
The presence of each is scaled by its naive Bayes log-count ratio, the log of
how much likelier it is in toxic than in other labelled documents, and a
logistic regression is fitted to the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm import batches
from sentiflow.llm.classifiers import training_docs
from sentiflow.llm.linear import Rows, fit_logistic, sigmoid

SIZES = range(4, 10)
BITS = 24

#: N-grams that the classifier keeps at most.
TELLING = 2000

#: Bytes of text whose n-grams are listed together; they take up to a hundred times as much memory.
SLICE_BYTES = 1 << 16

#: Labelled documents that a fit takes at most, on average.
TRAINING_ROWS = 4000


@dataclass(frozen=True)
class ToxicityModel:
    """The kept n-grams in ascending order and their weights."""

    intercept: float
    ngrams: np.ndarray
    weights: np.ndarray


def _present(texts: pa.Array, kept: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and n-gram of each n-gram that a text holds, once for each text, for runs of texts.

    ``kept`` tells for every n-gram whether it counts; by default all do.
    """
    for first, raw, offsets in batches.slices(pc.utf8_lower(texts), SLICE_BYTES):
        points, cuts = batches.characters(raw, offsets)
        found = [np.zeros(0, dtype=np.int64)]
        for size, ngrams in batches.char_ngrams_by_size(points, SIZES, BITS):
            at = np.arange(len(ngrams)) if kept is None else np.flatnonzero(kept[ngrams])
            row = np.searchsorted(cuts, at, side="right") - 1
            inside = at + size <= cuts[row + 1]
            found.append((row[inside] << BITS) | ngrams[at[inside]])
        pairs = np.sort(np.concatenate(found))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        yield first + (pairs >> BITS), pairs & ((1 << BITS) - 1)


def fit_texts(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """The model for texts and their labels of 0 or 1."""
    # No n-gram has more holders than there are texts, so small counts are enough.
    count = np.min_scalar_type(len(texts))
    inside, outside = np.zeros(1 << BITS, dtype=count), np.zeros(1 << BITS, dtype=count)
    for rows, ngrams in _present(texts):
        bad = toxic[rows] > 0
        np.add.at(inside, ngrams[bad], count.type(1))
        np.add.at(outside, ngrams[~bad], count.type(1))
    share, seen, uses = toxic.mean(), np.flatnonzero(inside), (int(inside.sum()), int(outside.sum()))
    inside, outside = inside[seen].astype(np.int32), outside[seen].astype(np.int32)
    holders = inside + outside
    excess = (inside - share * holders) / np.sqrt(holders)
    best = np.argsort(-excess, kind="stable")[:TELLING]
    best = np.sort(best[excess[best] > 0])
    ngrams = seen[best]

    ratio = np.log((inside[best] + 1) / (uses[0] + len(seen))) - np.log((outside[best] + 1) / (uses[1] + len(seen)))
    del inside, outside, holders, excess
    kept = np.zeros(1 << BITS, dtype=bool)
    kept[ngrams] = True
    features = [np.zeros(0, dtype=np.int32)] * len(texts)
    for rows, found in _present(texts, kept):
        numbers = (np.searchsorted(ngrams, found) + 1).astype(np.int32)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for row, part in zip(rows[starts], np.split(numbers, starts[1:]), strict=False):
            features[row] = part
    weights = fit_logistic(Rows.of(features), toxic, np.concatenate([[1], ratio]), ridge=1e-3, steps=40)
    return ToxicityModel(float(weights[0]), ngrams, weights[1:])


def score_texts(texts: pa.Array, model: ToxicityModel, kept: np.ndarray) -> np.ndarray:
    """Probability of each text; ``kept`` marks the model's n-grams among all."""
    margin = np.full(len(texts), model.intercept)
    for rows, ngrams in _present(texts, kept):
        np.add.at(margin, rows, model.weights[np.searchsorted(model.ngrams, ngrams)])
    return sigmoid(margin)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """The model for ``docs`` (doc_id, text) and ``labels`` (doc_id, label).

    With no labelled documents every later score is close to 0.
    """
    rows = training_docs(docs, labels, most).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    if not len(rows):
        return ToxicityModel(-20.0, np.zeros(0, dtype=np.int64), np.zeros(0))
    return fit_texts(rows["text"].cast(pa.large_string()).combine_chunks(), rows["label"].to_numpy())


def toxicity(docs: DataFrame, model: ToxicityModel, text: Column | str = "text") -> Column:
    """Probability between 0 and 1 that the whole text is toxic; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept = np.zeros(1 << BITS, dtype=bool)
        kept[sent.value.ngrams] = True
        for column in columns:
            yield pa.array(score_texts(column.cast(pa.large_string()).fill_null(""), sent.value, kept), pa.float64())

    return score(text)
