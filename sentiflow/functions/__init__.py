"""Column expressions used across the jobs."""

from sentiflow.functions.text import (
    POLAR_LABELS,
    STOP_WORDS,
    content_word_array,
    is_polar,
    is_stop_word,
    java_trim,
    normalised_label,
    two_decimals,
    unicode_strip,
    word_array,
)

__all__ = [
    "POLAR_LABELS",
    "STOP_WORDS",
    "content_word_array",
    "is_polar",
    "is_stop_word",
    "java_trim",
    "normalised_label",
    "two_decimals",
    "unicode_strip",
    "word_array",
]
