"""Judges text quality with countable rules and a calibrated classifier.

The rules look at the words and lines of a whole text. The classifier is a
logistic regression on hashed word and character n-grams, fitted to labelled
documents. Its scores are calibrated on labelled documents that the fit did not
see, so that a fixed threshold on the probability means the same for every
model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sentiflow.llm import batches
from sentiflow.llm.classifiers import presence, probability, training_rows
from sentiflow.llm.linear import Rows, fit_logistic

BITS = 18
FEATURES = presence(char_sizes=(1, 2, 3), word_sizes=(1, 2), bits=BITS, lower=False)

#: Labelled documents that a fit takes at most, on average.
TRAINING_ROWS = 4000

#: Texts fail with fewer words, or a greater percentage of words in repeated five-word runs.
LEAST_WORDS, MOST_REPEATED = 10, 20

#: Texts fail if the probability of good quality is below this.
LEAST_PROBABILITY = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPACES = " \t\n\v\f\r"
_SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"], dtype=np.uint8)


def _repeated_words(hashes: np.ndarray, window: int = 5) -> int:
    """Words that lie in a run of ``window`` words which occurs more than once."""
    if len(hashes) <= window:
        return 0
    runs, _ = batches.shingles(hashes, np.array([0, len(hashes)]), window)
    _, which, uses = np.unique(runs, return_inverse=True, return_counts=True)
    marks = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(uses[which] > 1)
    marks[starts] += 1
    marks[starts + window] -= 1
    return int((np.cumsum(marks) > 0).sum())


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The counts that the rules use; all 0 for a null text."""
    for column in columns:
        texts = column.cast(pa.large_string()).fill_null("")
        rows = []
        for first, raw, offsets in batches.slices(texts):
            hashes, cuts = batches.words(raw, offsets)
            starts_character = (raw & 0xC0) != 0x80
            in_word = np.concatenate([[0], np.cumsum(starts_character & ~batches.is_space(raw))])[offsets]
            symbols = np.concatenate([[0], np.cumsum(np.isin(raw, _SYMBOLS))])[offsets]
            for i in range(len(offsets) - 1):
                lines = [line for line in texts[first + i].as_py().split("\n") if line.strip(_SPACES)]
                rows.append((cuts[i + 1] - cuts[i], in_word[i + 1] - in_word[i], symbols[i + 1] - symbols[i], len(lines) - len(set(lines)), _repeated_words(hashes[cuts[i] : cuts[i + 1]])))
        table = np.array(rows, dtype=np.int64).reshape(-1, 5)
        yield pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(5)], COUNTS)


def fails_rules(counts: str) -> Column:
    """Whether the counted text is too short or repeats itself too much."""
    return F.expr(f"{counts}.n_words < {LEAST_WORDS} or 100 * {counts}.n_repeat_words > {MOST_REPEATED} * {counts}.n_words")


def _calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from raw margins to probabilities (Platt scaling)."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    slope, intercept = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + intercept, -35, 35)))
        spread = p * (1 - p) + 1e-9
        gradient = np.array([((p - target) * margin).sum(), (p - target).sum()])
        curve = np.array([[(spread * margin**2).sum() + 1e-6, (spread * margin).sum()], [(spread * margin).sum(), spread.sum() + 1e-6]])
        change = np.linalg.solve(curve, gradient)
        slope, intercept = slope - change[0], intercept - change[1]
    return slope, intercept


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> np.ndarray:
    """Calibrated weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 1 for good).

    With fewer than ten labelled documents the classifier passes every text.
    """
    rows, good = training_rows(docs, labels, FEATURES, most)
    width = 1 << BITS
    if len(good) < 10:
        weights = np.zeros(width)
        weights[0] = 20
        return weights
    each = np.split(rows.features, rows.offsets[1:-1])
    held = np.arange(len(good)) % 4 == 0
    part = lambda chosen: Rows.of([row[1:] for row, x in zip(each, chosen, strict=True) if x])
    weights = fit_logistic(part(~held), good[~held], np.ones(width), ridge=1e-3, steps=60)
    slope, intercept = _calibrate(part(held).times(weights), good[held])
    weights = weights * slope
    weights[0] += intercept
    return weights


def good_quality(docs: DataFrame, weights: np.ndarray, text: Column | str = "text") -> Column:
    """Calibrated probability between 0 and 1 that the whole text is of good quality."""
    return probability(docs, text, FEATURES, weights)
