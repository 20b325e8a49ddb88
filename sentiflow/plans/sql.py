"""Reference SQL pieces shared by the jobs' own reference queries.

Each job module keeps, beside its code, a SQL statement that states what the
job returns over the same tables registered as views under their names. The
statements are written for DuckDB and are used by the test suite to check
the Spark jobs. These fragments keep the common definitions in one place.
"""

from __future__ import annotations

from sentiflow.functions.text import STOP_WORDS, STRIP_CLASS

# SQL list of the 160 stop words.
STOP_WORDS_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)


def java_trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def unicode_strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{STRIP_CLASS}+|{STRIP_CLASS}+$', '', 'g')"


def query_word_sql(expr: str = "word") -> str:
    return f"lower({unicode_strip_sql(expr)})"


def label_sql(expr: str = "sentiment") -> str:
    return f"lower({java_trim_sql(expr)})"


def utc_day_sql(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


# Latest delivery of each post.
CURRENT_POSTS_SQL = """
SELECT tweet_id, group_id, topic_name, sentiment, text, posted_at, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at DESC) AS rn
  FROM tweet_feed
) WHERE rn = 1
"""

def words_sql(expr: str) -> str:
    """Runs of a-z after full lower-casing; U+0130 lower-cases to i and a
    combining dot, which splits the word as in Spark."""
    return f"regexp_extract_all(lower(replace({expr}, chr(304), 'i' || chr(775))), '[a-z]+')"


def content_words_sql(expr: str) -> str:
    return f"list_filter({words_sql(expr)}, lambda x: x NOT IN ({STOP_WORDS_SQL}))"


# Earliest delivery of each post (any one of exact copies).
FIRST_DELIVERIES_SQL = """
SELECT tweet_id, group_id, topic_name, sentiment, text, posted_at, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY ingested_at ASC) AS rn
  FROM tweet_feed
) WHERE rn = 1
"""

# Every word occurrence of the current posts, 0-based position, stop words kept.
POST_TOKENS_SQL = f"""
SELECT tweet_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT tweet_id, {words_sql('text')} AS w FROM ({CURRENT_POSTS_SQL}))
"""

# Non-stop word occurrences of the current posts.
POST_WORDS_SQL = f"""
SELECT tweet_id, position, word FROM ({POST_TOKENS_SQL}) WHERE word NOT IN ({STOP_WORDS_SQL})
"""

# Current posts with a polar label; sentiment normalised to positive/negative.
POLAR_POSTS_SQL = f"""
SELECT * REPLACE ({label_sql()} AS sentiment) FROM ({CURRENT_POSTS_SQL})
WHERE {label_sql()} IN ('positive', 'negative')
"""

# Non-stop word occurrences of polar current posts, with the normalised label.
POLAR_WORDS_SQL = f"""
SELECT p.tweet_id, p.sentiment, p.topic_name, p.posted_at, w.position, w.word
FROM ({POLAR_POSTS_SQL}) p JOIN ({POST_WORDS_SQL}) w USING (tweet_id)
"""


def format_two_decimals_sql(expr: str) -> str:
    return f"printf('%.2f', {expr})"
