"""Bursts and periods, against trying out every possible cut."""

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest

import oracle
from sentiflow.operators.changes import burst_days, steady_periods
from sentiflow.plans.shifts import topic_sentiment_periods, word_bursts
from sentiflow.plans.sql import POLAR_POSTS_SQL, content_words_sql, java_trim_sql, utc_day_sql


def every_burst(uses, posts):
    """The best of all sequences of normal and burst days."""
    p = sum(uses) / sum(posts)
    if not 0 < p < 0.5:
        return (0,) * len(uses)
    best = None
    for days in itertools.product((0, 1), repeat=len(uses)):
        cost = sum(-(r * math.log(p * (1 + b)) + (n - r) * math.log(1 - p * (1 + b))) for b, r, n in zip(days, uses, posts))
        cost += math.log(len(uses)) * sum(b > a for a, b in zip((0, *days), days))
        if best is None or cost < best[0] - 1e-9 or (cost <= best[0] + 1e-9 and sum(days) < sum(best[1])):
            best = cost, days
    return best[1]


def every_cut(positive, negative):
    """The best of all cuts into periods."""
    days, log = len(positive), lambda k, n: k * math.log(k / n) if k else 0
    found = []
    for breaks in itertools.chain.from_iterable(itertools.combinations(range(1, days), k) for k in range(days)):
        edges, cost = [0, *breaks, days], len(breaks) * math.log(sum(positive) + sum(negative))
        for a, b in itertools.pairwise(edges):
            p, g = sum(positive[a:b]), sum(negative[a:b])
            cost -= log(p, p + g) + log(g, p + g)
        found.append((cost, len(breaks), breaks))
    least = min(found)[0]
    breaks = min(x[1:] for x in found if x[0] <= least + 1e-9)[1]
    return [(a, b - 1) for a, b in itertools.pairwise([0, *breaks, days])]


def test_bursts_are_the_best_of_all():
    random = np.random.default_rng(5)
    for _ in range(60):
        posts = random.integers(0, 60, 9)
        posts[0] += 1
        uses = np.minimum(random.poisson(posts * random.choice([0.05, 0.1, 0.4], 9)), posts)
        assert tuple(burst_days(uses[None, :], posts)[0].astype(int)) == every_burst(uses.tolist(), posts.tolist())


def test_periods_are_the_best_of_all():
    random = np.random.default_rng(6)
    for _ in range(60):
        share = random.choice([0.1, 0.5, 0.9], 8).repeat(random.integers(1, 4, 8))[:9]
        posts = random.integers(1, 30, len(share))
        negative = random.binomial(posts, share)
        assert list(steady_periods(posts - negative, negative)) == every_cut((posts - negative).tolist(), negative.tolist())
    assert list(steady_periods(np.array([3]), np.array([0]))) == [(0, 0)]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, oracle.duck_connection(path)


GROUPS_SQL = f"""
SELECT *, {utc_day_sql('posted_at')} AS day FROM ({POLAR_POSTS_SQL}) WHERE posted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY tweet_id) = 1
"""


def test_bursts_of_the_feed(spark, tables):
    path, con = tables
    daily = dict(con.execute(f"SELECT day, count(*) FROM ({GROUPS_SQL}) GROUP BY 1").fetchall())
    first = min(daily)
    days = (max(daily) - first).days + 1
    posts = np.array([daily.get(first + dt.timedelta(k), 0) for k in range(days)])
    uses = {}
    for word, day, n in con.execute(f"SELECT unnest(list_distinct({content_words_sql('text')})) AS word, day, count(*) FROM ({GROUPS_SQL}) GROUP BY 1, 2").fetchall():
        uses.setdefault(word, np.zeros(days, dtype=np.int64))[(day - first).days] = n
    expected = set()
    for word, row in uses.items():
        bursts = burst_days(row[None, :], posts)[0]
        for burst, run in itertools.groupby(range(days), lambda k: bursts[k]):
            run = list(run)
            if burst:
                usual = round(row.sum() / posts.sum() * posts[run].sum(), 6)
                expected.add((word, first + dt.timedelta(run[0]), first + dt.timedelta(run[-1]), int(row[run].sum()), usual))
    assert {(*r[:4], round(r[4], 6)) for r in word_bursts(spark, path).collect()} == expected


def test_periods_cover_every_topic(spark, tables):
    path, con = tables
    topic = f"lower({java_trim_sql('topic_name')})"
    histories = con.execute(f"SELECT {topic}, min(day), max(day), count(*), count(*) FILTER (WHERE sentiment = 'negative') FROM ({GROUPS_SQL}) GROUP BY 1").fetchall()
    found = {}
    for row in sorted(topic_sentiment_periods(spark, path).collect(), key=lambda r: r.period):
        found.setdefault(row.topic, []).append(row)
    assert [r.period for rows in found.values() for r in rows] == [k + 1 for rows in found.values() for k in range(len(rows))]
    assert all(a.end_day < b.start_day for rows in found.values() for a, b in itertools.pairwise(rows))
    assert {(t, r[0].start_day, r[-1].end_day, sum(x.n_posts for x in r), sum(x.n_negative for x in r)) for t, r in found.items()} == set(histories)
