"""Column expressions shared by every job: trimming, label tests and tokens.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never send a row to a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed stop-word list of the counting job: 160 distinct words. It keeps
# the negations (no, nor, not) out of the counts and is not Spark's
# StopWordsRemover default list.
STOP_WORDS: tuple[str, ...] = tuple(
    """
    a about above after again against ain all am an and any are aren as at be because been before being
    below between both but by can cannot couldn d did didn do does doesn doing don down during each else
    every everything few for from further had hadn has hasn have haven having he her here hers herself
    him himself his how i if in into is isn it its itself just ll m ma me mightn more most must mustn my
    myself needn no nor not now o of off on once one only or other our ours ourselves out over own re s
    same say shan she should so some such t than that the their theirs them themselves then there these
    they this those through to too under until up ve very was wasn we were weren what when where which
    while who whom why will with without won wouldn y you your yours yourself yourselves
    """.split()
)

# Characters removed by a Java-style trim: every code point up to U+0020.
TRIM_CLASS = r"[\x00-\x20]"

# Characters removed by a Python-style strip: Unicode white space plus the
# four information separators U+001C..U+001F that Python also treats as space.
STRIP_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A word is a maximal run of ASCII letters in the lower-cased text, so digits,
# apostrophes, accented letters and punctuation all separate words.
WORD_PATTERN = "[a-z]+"

POLAR_LABELS = ("positive", "negative")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: str | Column) -> Column:
    """Remove every character up to U+0020 from both ends (Java's String.trim)."""
    return F.regexp_replace(_col(c), rf"^{TRIM_CLASS}+|{TRIM_CLASS}+\z", "")


def unicode_strip(c: str | Column) -> Column:
    """Remove Unicode white space from both ends (Python's str.strip)."""
    return F.regexp_replace(_col(c), rf"^{STRIP_CLASS}+|{STRIP_CLASS}+\z", "")


def normalised_label(c: str | Column = "sentiment") -> Column:
    """Label trimmed Java-style and lower-cased; null stays null."""
    return F.lower(java_trim(c))


def is_polar(label: str | Column) -> Column:
    """True when an already normalised label is positive or negative."""
    return _col(label).isin(*POLAR_LABELS)


def normalize_text(text: str | Column) -> Column:
    """Lower-cased text with everything but ASCII letters and white space
    turned into a space; splitting it on white space gives ``word_array``."""
    return F.regexp_replace(F.lower(_col(text)), r"[^a-z\s]", " ")


def word_array(text: str | Column) -> Column:
    """Array of the words of a text: runs of a-z after full lower-casing."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def content_word_array(text: str | Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Words of a text in order, stop words removed, repeats kept."""
    return F.filter(word_array(text), lambda w: ~w.isin(*stop_words))


def is_stop_word(word: str | Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    return _col(word).isin(*stop_words)


def two_decimals(pct: str | Column) -> Column:
    """Render a double with exactly two decimals, half-to-even on the exact
    binary value (as Python's ``'%.2f'``), without grouping separators."""
    return F.regexp_replace(F.format_number(_col(pct), 2), ",", "")
