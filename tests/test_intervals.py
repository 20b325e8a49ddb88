"""Shrunk shares and their bounds, against exact sums and a plain search."""

import itertools
import math

import numpy as np
import pytest

from sentiflow.operators.shrinkage import beta_quantiles, fit_beta
from sentiflow.plans.feed import feed_polarity_share
from sentiflow.plans.intervals import word_polarity_intervals


def likelihood(a, b, words):
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(times * (beta(a + k, b + n - k) - beta(a, b)) for (k, n), times in words.items())


def tallied(words):
    """How many words have each count, as the fit takes them."""
    parts = []
    for number in (lambda k, n: k, lambda k, n: n - k, lambda k, n: n):
        sizes = {}
        for (k, n), times in words.items():
            sizes[number(k, n)] = sizes.get(number(k, n), 0) + times
        parts.append((np.array(list(sizes)), np.array(list(sizes.values()))))
    return parts


@pytest.mark.parametrize("a,b", [(0.3, 0.4), (2.0, 5.0), (40.0, 10.0)])
def test_fit_is_the_most_likely_pair(a, b):
    random = np.random.default_rng(7)
    n = random.geometric(0.05, 3000)
    words = {}
    for k, total in zip(random.binomial(n, random.beta(a, b, 3000)).tolist(), n.tolist()):
        words[k, total] = words.get((k, total), 0) + 1
    found = fit_beta(*tallied(words))
    assert found == pytest.approx((a, b), rel=0.25)
    best = likelihood(*found, words)
    assert all(likelihood(found[0] * x, found[1] * y, words) <= best for x, y in itertools.product((0.99, 1, 1.01), repeat=2))


def test_fit_of_odd_counts_ends():
    empty = np.array([], dtype=np.int64)
    assert fit_beta(*[(empty, empty)] * 3) == (1.0, 1.0)
    for words in ({(0, 3): 4}, {(5, 5): 1}, {(1, 1): 3, (0, 1): 1}, {(50, 100): 9}, {(0, 9): 3, (9, 9): 3}):
        a, b = fit_beta(*tallied(words))
        assert 0 < a < math.inf and 0 < b < math.inf


@pytest.mark.parametrize("a,b", [(1, 1), (1, 30), (7, 2), (400, 600), (3, 5000)])
def test_quantiles_hold_their_share(a, b):
    """For whole numbers, the share below x is the chance of ``a`` successes or more in a + b - 1 trials."""
    n = a + b - 1
    for level, x in zip((0.025, 0.5, 0.975), beta_quantiles([a], [b], (0.025, 0.5, 0.975))[0]):
        log = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(x) + (n - k) * math.log1p(-x)
        assert math.fsum(math.exp(log(k)) for k in range(a, n + 1)) == pytest.approx(level, abs=2e-4)


def test_quantiles_of_extreme_shares():
    low, high = beta_quantiles([0.01, 0.5, 1e6, 1e-6], [0.01, 1e7, 1e6, 1.0], (0.025, 0.975)).T
    assert low == pytest.approx([0, 0, 0.5, 0], abs=1e-3) and high == pytest.approx([1, 0, 0.5, 0], abs=1e-3)


def test_every_word_has_bounds(spark, data_root):
    tables = f"{data_root}/odd"
    rows = word_polarity_intervals(spark, tables).collect()
    assert {(r.word, r.positive_count, r.total_count) for r in rows} == {(r.word, r.positive_count, r.total_count) for r in feed_polarity_share(spark, tables).collect()}
    assert all(0 <= r.low_pct < r.shrunk_pct < r.high_pct <= 100 for r in rows)
    by_counts = {}
    for r in rows:
        by_counts.setdefault((r.positive_count, r.total_count), set()).add((r.shrunk_pct, r.low_pct, r.high_pct))
    assert all(len(values) == 1 for values in by_counts.values())
    # The mean of word k of n is (a + k) / (a + b + n), so two words with different counts give both parameters.
    (k1, n1), (k2, n2) = sorted(by_counts)[0], max(by_counts, key=lambda c: c[1])
    s1, s2 = (next(iter(by_counts[c]))[0] / 100 for c in ((k1, n1), (k2, n2)))
    a, b = np.linalg.solve([[1 - s1, -s1], [1 - s2, -s2]], [s1 * n1 - k1, s2 * n2 - k2])
    words = {}
    for r in rows:
        words[r.positive_count, r.total_count] = words.get((r.positive_count, r.total_count), 0) + 1
    assert all(likelihood(a * x, b * y, words) <= likelihood(a, b, words) + 1e-6 for x, y in itertools.product((0.98, 1, 1.02), repeat=2))
