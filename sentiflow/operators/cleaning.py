"""Cleaning raw CSV export lines into ``label,text`` lines.

Raw exports have the positional layout ``group_id,topic_name,sentiment,text``.
Each physical line is judged alone: quote state never carries over to the
next line, so a text with a line break is cleaned fragment by fragment.
This is deliberately not CSV parsing (see ``flatten_quotes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker words: a raw line holding either of them anywhere is dropped.
MARKER_WORDS = ("Neutral", "Irrelevant")

# Fewest comma-separated fields a raw record must have (empty ones count).
MIN_FIELDS = 4


def has_marker(line: str | Column = "line", markers: tuple[str, ...] = MARKER_WORDS) -> Column:
    """Case-sensitive substring test on the raw line."""
    c = F.col(line) if isinstance(line, str) else line
    test = F.lit(False)
    for m in markers:
        test = test | c.contains(m)
    return test


def flattened(line: str | Column = "line") -> Column:
    """The line with every ``"`` removed and commas inside quotes made spaces.

    Splitting at every quote, the pieces at odd positions lie inside quotes.
    A doubled quote toggles twice around an empty piece, so it simply
    vanishes, and an unclosed quote blanks commas to the end of the line.
    Lines without a quote skip the array work.
    """
    c = F.col(line) if isinstance(line, str) else line
    pieces = F.split(c, '"', -1)
    joined = F.array_join(
        F.transform(pieces, lambda s, i: F.when(i % 2 == 1, F.replace(s, F.lit(","), F.lit(" "))).otherwise(s)),
        "",
    )
    return F.when(c.contains('"'), joined).otherwise(c)


def field_count_at_least(line: str | Column, n: int = MIN_FIELDS) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(c, ",", n)) >= n


def after_second_comma(line: str | Column) -> Column:
    """Everything after the second comma, unchanged (later commas kept)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.get(F.split(c, ",", 3), 2)


def drop_marked_lines(df: DataFrame, line: str = "line", markers: tuple[str, ...] = MARKER_WORDS) -> DataFrame:
    """Keep lines that contain none of the marker words."""
    return df.filter(~has_marker(line, markers))


def flatten_quotes(df: DataFrame, line: str = "line", out: str = "flattened_line") -> DataFrame:
    return df.withColumn(out, flattened(line))


def drop_short_lines(df: DataFrame, line: str = "flattened_line", n: int = MIN_FIELDS) -> DataFrame:
    """Drop lines with fewer than ``n`` comma-separated fields (empty ones count)."""
    return df.filter(field_count_at_least(line, n))


def drop_leading_fields(df: DataFrame, line: str = "flattened_line", out: str = "labelled_line") -> DataFrame:
    """Keep everything after the second comma: ``group_id`` and
    ``topic_name`` go, the rest (later commas included) stays as it is."""
    return df.withColumn(out, after_second_comma(line))


def strip_leading_fields(df: DataFrame, line: str = "flattened_line", out: str = "labelled_line") -> DataFrame:
    """Drop lines with fewer than four comma fields, then drop the first two
    fields (``group_id``, ``topic_name``) of the rest; nothing is reordered."""
    return drop_leading_fields(drop_short_lines(df, line), line, out)


def clean_lines(df: DataFrame, line: str = "line", out: str = "cleaned_line") -> DataFrame:
    """Marker test on the raw line, quote flattening, field-count test and
    field drop, in that order. One narrow stage, no shuffle."""
    flat = F.col("_flat")
    return (
        df.filter(~has_marker(line))
        .withColumn("_flat", flattened(line))
        .filter(field_count_at_least(flat))
        .withColumn(out, after_second_comma(flat))
        .drop("_flat")
    )


def clean_reject_reason(line: str | Column = "line") -> Column:
    """``marker``, ``short`` or null (kept) for a raw export line."""
    c = F.col(line) if isinstance(line, str) else line
    return (
        F.when(has_marker(c), F.lit("marker"))
        .when(~field_count_at_least(flattened(c)), F.lit("short"))
    )


def export_line_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines that cleaning drops, with the reason they were dropped."""
    return df.withColumn("reason", clean_reject_reason(line)).filter(F.col("reason").isNotNull())
