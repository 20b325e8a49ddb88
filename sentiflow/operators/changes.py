"""Finds spans of days in daily counts: bursts of a word, periods of steady sentiment.

Both choose the cut of a history that explains its counts best while every span
costs something, so that chance alone makes none. Totals within ``TIE`` are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

TIE = 1e-9


def burst_days(uses: np.ndarray, posts: np.ndarray) -> np.ndarray:
    """For each row of daily ``uses`` of a word among daily ``posts``, the days on which it bursts.

    On a normal day a post uses the word with its overall share, in a burst with
    twice that. A burst costs the logarithm of the number of days; of equal
    solutions the one with fewer burst days is taken.
    """
    words, days = uses.shape
    share = uses.sum(axis=1) / max(1, posts.sum())
    able = (share > 0) & (share < 0.5)
    p = np.where(able, share, 0.25)[:, None]
    # What a burst day costs more than a normal one.
    extra = -(uses * np.log(2.0) + (posts - uses) * (np.log1p(-2 * p) - np.log1p(-p)))
    start = np.log(days)

    def better(a: tuple, b: tuple) -> np.ndarray:
        """Where ``b`` is cheaper than ``a``, or as cheap with fewer burst days."""
        return (b[0] < a[0] - TIE) | ((b[0] <= a[0] + TIE) & (b[1] < a[1]))

    normal = np.zeros(words), np.zeros(words, dtype=np.int64)
    burst = np.full(words, np.inf), np.zeros(words, dtype=np.int64)
    ended, went_on = np.zeros((2, words, days), dtype=bool)
    for day in range(days):
        begun = normal[0] + start, normal[1]
        went_on[:, day] = ~better(burst, begun)
        ended[:, day] = better(normal, burst)
        before = tuple(np.where(went_on[:, day], a, b) for a, b in zip(burst, begun, strict=True))
        normal = tuple(np.where(ended[:, day], a, b) for a, b in zip(burst, normal, strict=True))
        burst = before[0] + extra[:, day], before[1] + 1
    found = np.zeros((words, days), dtype=bool)
    state = better(normal, burst)
    for day in range(days - 1, -1, -1):
        found[:, day] = state
        state = np.where(state, went_on[:, day], ended[:, day])
    return found & able[:, None]


def steady_periods(positive: np.ndarray, negative: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last place of each period of steady shares in a history of daily counts.

    Every period after the first costs the logarithm of the number of posts. Of
    equal solutions the one with fewer periods is taken, then that with the
    earliest breaks.
    """
    days = len(positive)
    p, g = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (positive, negative))
    penalty = np.log(p[-1] + g[-1])
    # The cheapest way to cut the days from each one on, its number of periods, and where its second period starts.
    cost, number, following = np.zeros(days + 1), np.zeros(days + 1, dtype=np.int64), np.full(days + 1, days)
    for first in range(days - 1, -1, -1):
        a, b = p[first + 1 :] - p[first], g[first + 1 :] - g[first]
        total = a + b
        fit = -(a * np.log(np.maximum(a, 1) / total) + b * np.log(np.maximum(b, 1) / total))
        costs = fit + cost[first + 1 :] + np.where(np.arange(first + 1, days + 1) < days, penalty, 0)
        equal = np.flatnonzero(costs <= costs.min() + TIE)
        best = equal[np.argmin(number[first + 1 + equal])]
        cost[first], number[first], following[first] = costs[best], number[first + 1 + best] + 1, first + 1 + best
    first = 0
    while first < days:
        yield first, int(following[first]) - 1
        first = int(following[first])
