"""Repeated phrases against counting every phrase of every length."""

import os
from collections import defaultdict

import oracle
from sentiflow.plans.phrases import repeated_phrases
from sentiflow.plans.sql import POLAR_POSTS_SQL, content_words_sql


def every_phrase(posts, min_groups):
    """The phrases to return, found by counting all of one length before the next."""
    common, length = {}, 2
    while True:
        groups, holders = defaultdict(set), defaultdict(set)
        for tweet, group, sentiment, words in posts:
            for i in range(len(words) - length + 1):
                phrase = tuple(words[i : i + length])
                groups[phrase].add(group)
                holders[phrase].add((tweet, sentiment))
        found = {p: (len(g), *[sum(s == side for _, s in holders[p]) for side in ("positive", "negative")]) for p, g in groups.items() if len(g) >= min_groups}
        if not found:
            break
        common |= found
        length += 1
    covered = {(part, counts[0]) for phrase, counts in common.items() for part in (phrase[1:], phrase[:-1])}
    return sorted((" ".join(p), len(p), *counts) for p, counts in common.items() if (p, counts[0]) not in covered)


def write_feed(spark, folder, rows):
    """A feed of made-up posts: (tweet_id, group_id, sentiment, text)."""
    feed = spark.createDataFrame(rows, "tweet_id long, group_id long, sentiment string, text string")
    feed.selectExpr("*", "'Game' as topic_name", "timestamp'2026-01-05 10:00:00' as posted_at", "timestamp'2026-01-05 11:00:00' as ingested_at").write.parquet(os.path.join(folder, "tweet_feed.parquet"))


def test_all_phrases_of_the_feed(spark, data_root):
    for tables in ("sf0.01", "odd"):
        path = os.path.join(data_root, tables)
        posts = oracle.duck_connection(path).execute(f"SELECT tweet_id, group_id, sentiment, {content_words_sql('text')} FROM ({POLAR_POSTS_SQL}) WHERE text IS NOT NULL").fetchall()
        assert sorted(map(tuple, repeated_phrases(spark, path).collect())) == every_phrase(posts, 10)


def test_long_and_overlapping_phrases(spark, tmp_out):
    spell = lambda n: "".join(chr(97 + int(d)) for d in f"{n:03d}") + "x"
    passage = [spell(n) for n in range(45)]
    texts = [
        " ".join(passage),
        "zeta " + " ".join(passage) + " omega",
        " ".join(passage[:20]) + " zeta " + " ".join(passage[15:]),  # two stretches that share words
        " ".join(passage[7:16] * 3),
        "zeta zeta zeta zeta zeta",
        "zeta zeta zeta",
        "",
        None,
        "zeta",
    ]
    rows = [(i, i // 2 if i > 3 else i, ("Positive", "negative ")[i % 2], text) for i, text in enumerate(texts * 2)]
    write_feed(spark, tmp_out, rows)
    posts = [(i, group, label.strip().lower(), text.split()) for i, group, label, text in rows if text]
    for min_groups in (2, 3, 4):
        found = sorted(map(tuple, repeated_phrases(spark, tmp_out, min_groups).collect()))
        assert found == every_phrase(posts, min_groups)
        assert max(row[1] for row in found) >= 30


def test_no_posts(spark, tmp_out):
    write_feed(spark, tmp_out, [])
    assert repeated_phrases(spark, tmp_out).collect() == []
