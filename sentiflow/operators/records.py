"""Parsing cleaned labelled lines into ``(sentiment, text)`` records.

A labelled line is ``label,text`` (CSV form) or ``label<white space>text``
(TXT form); the form is decided per line, so a file may mix both.

After a Java-style trim (every character up to U+0020):

- a header ``sentiment,text`` in any ASCII case is dropped;
- the CSV form wins when the part before the first comma, trimmed, is
  ``positive`` or ``negative`` in any case;
- else the line is split at the first run of space, tab, LF, VT, FF or CR and
  the first part is tested the same way;
- else the line is dropped.

The label keeps its spelling and the text is trimmed. Both forms are one
regular expression, so parsing is a single filter plus two extractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import TRIM_CLASS, java_trim

HEADER_PATTERN = rf"(?i)^{TRIM_CLASS}*sentiment,text{TRIM_CLASS}*\z"

# Group 1 is the label; the text is group 2 (CSV form) or group 3 (TXT form).
RECORD_PATTERN = (
    rf"(?is)^{TRIM_CLASS}*(positive|negative)"
    rf"(?:{TRIM_CLASS}*,{TRIM_CLASS}*(.*[^\x00-\x20])?"
    rf"|[\x00-\x08\x0e-\x1f]*[\x09-\x0d ]{TRIM_CLASS}*(.*[^\x00-\x20]))"
)


# The label and its separator at the start of a record, in either form.
RECORD_PREFIX_PATTERN = (
    rf"^{TRIM_CLASS}*(?i:positive|negative)(?:{TRIM_CLASS}*,|[\x00-\x08\x0e-\x1f]*[\x09-\x0d ])"
)

# What surrounds the label inside a record prefix.
_LABEL_PADDING = "".join(chr(c) for c in range(0x21)) + ","


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(line: str | Column = "line") -> Column:
    return _col(line).rlike(HEADER_PATTERN)


def is_record(line: str | Column = "line") -> Column:
    return _col(line).rlike(RECORD_PATTERN)


def record_label(line: str | Column = "line") -> Column:
    return F.regexp_extract(_col(line), RECORD_PATTERN, 1)


def record_text(line: str | Column = "line") -> Column:
    c = _col(line)
    return F.concat(F.regexp_extract(c, RECORD_PATTERN, 2), F.regexp_extract(c, RECORD_PATTERN, 3))


def drop_header_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Remove header lines wherever they stand; a leading U+FEFF is kept."""
    return df.filter(~is_header(line))


def parse_labelled(df: DataFrame, line: str = "line", keep_line: bool = False) -> DataFrame:
    """Lines to records ``sentiment, text``; everything else is dropped.

    Only ``positive`` and ``negative`` labels (any case) can parse, so this
    also keeps only polar records. Headers never match the record pattern.
    """
    parsed = df.filter(is_record(line)).withColumn("sentiment", record_label(line)).withColumn(
        "text", record_text(line)
    )
    return parsed if keep_line else parsed.drop(line)


def counting_records(df: DataFrame, line: str = "line") -> DataFrame:
    """``sentiment, text`` for counting words, from one anchored match.

    The record prefix (padding, label, then the comma or first white space)
    is matched once; the label is the prefix without its padding and the
    text is everything after it, untrimmed. A line whose prefix matches but
    that ``parse_labelled`` rejects has nothing but padding after the label,
    hence no words, so the word counts are the same while the full record
    pattern is not evaluated per line.
    """
    prefix = F.regexp_extract(_col(line), RECORD_PREFIX_PATTERN, 0)
    rest = [c for c in df.columns if c != line]
    with_prefix = df.select(*rest, _col(line).alias("_line"), prefix.alias("_prefix")).filter(F.col("_prefix") != "")
    return with_prefix.select(
        *rest,
        F.translate("_prefix", _LABEL_PADDING, "").alias("sentiment"),
        F.col("_line").substr(F.length("_prefix") + 1, F.length("_line")).alias("text"),
    )


def labelled_reject_reason(line: str | Column = "line") -> Column:
    """``blank``, ``header``, ``unparsed`` or null (parsed) for a labelled line."""
    c = _col(line)
    return (
        F.when(java_trim(c) == "", F.lit("blank"))
        .when(is_header(c), F.lit("header"))
        .when(~is_record(c), F.lit("unparsed"))
    )


def labelled_line_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines the count job silently drops, each with its reason."""
    return df.withColumn("reason", labelled_reject_reason(line)).filter(F.col("reason").isNotNull())


def keep_polar(df: DataFrame, sentiment: str = "sentiment") -> DataFrame:
    """Keep rows whose label, Java-trimmed and lower-cased, is positive or
    negative; the spelling is left alone."""
    return df.filter(F.lower(java_trim(sentiment)).isin("positive", "negative"))
