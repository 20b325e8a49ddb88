"""The three jobs over a user's own files: clean, count and look up words.

Each job takes the path of its input (a file or a folder) and can run alone;
in sequence each reads what the one before it wrote. Output replaces earlier
output at its path. A missing input path raises Spark's ``AnalysisException``
before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiflow.operators import polarity as P
from sentiflow.operators.cleaning import clean_lines
from sentiflow.plans.labelled import labelled_word_counts
from sentiflow.sources.files import read_labelled_lines, read_raw_lines, read_word_counts, write_cleaned, write_word_counts


def clean_files(spark: SparkSession, raw_path: str, cleaned_path: str) -> None:
    """Raw CSV exports in, unquoted ``label,text`` lines out."""
    write_cleaned(clean_lines(read_raw_lines(spark, raw_path)), cleaned_path)


def count_files(spark: SparkSession, labelled_path: str, counts_path: str) -> None:
    """Labelled lines in CSV or TXT form in, a headerless count file in report order out."""
    write_word_counts(labelled_word_counts(read_labelled_lines(spark, labelled_path)), counts_path)


def look_up_in_files(spark: SparkSession, counts_path: str, requests: DataFrame) -> DataFrame:
    """Answers each of ``requests`` (``request_id``, ``word``) from a count file."""
    answers = P.lookup_words(requests, P.word_polarity(read_word_counts(spark, counts_path)))
    return answers.select("request_id", "query_word", "found", *P.POLARITY_COLUMNS[1:3], *P.POLARITY_COLUMNS[4:])
