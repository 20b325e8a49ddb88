"""Shares of rare and common things made comparable.

A word used twice, both times in positive posts, is hardly all positive. Its share is
therefore drawn towards those of all words: they are taken to follow one beta
distribution, which is fitted to their counts, and a word's own counts then narrow it.
"""

from __future__ import annotations

import math

import numpy as np

#: Above this sum of both parameters all shares are practically equal.
MAX_STRENGTH = 1e6

#: Points at which a distribution is added up.
_POINTS = 2048


def _log_gamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The logarithm of the gamma function with its first and second derivative, for positive numbers."""
    x = np.asarray(x, dtype=np.float64)
    below = x + np.arange(8.0).reshape(-1, *[1] * x.ndim)  # the series needs numbers of eight or more
    z = x + 8
    value = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    slope = np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    curve = 1 / z + 1 / (2 * z**2) + 1 / (6 * z**3) - 1 / (30 * z**5) + 1 / (42 * z**7)
    return value - np.log(below).sum(0), slope - (1 / below).sum(0), curve + (1 / below**2).sum(0)


def _rise(start: float, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sum over all words of log gamma(start + count) - log gamma(start), with both derivatives."""
    return np.array([(words * (high - low)).sum() for high, low in zip(_log_gamma(start + counts), _log_gamma(np.float64(start)), strict=True)])


def fit_beta(successes: tuple[np.ndarray, np.ndarray], failures: tuple[np.ndarray, np.ndarray], totals: tuple[np.ndarray, np.ndarray]) -> tuple[float, float]:
    """The parameters of the beta distribution that makes all words' counts most likely.

    The likelihood depends only on how many words have each number of successes, of
    failures and of both, so each argument is a pair of arrays: numbers, and words with
    that number. Where no finite pair is best (equal shares, or no word used twice) the
    search ends at ``MAX_STRENGTH``. Without words both parameters are 1.
    """
    if not totals[1].sum():
        return 1.0, 1.0

    def likelihood(logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        a, b = np.exp(logs)
        (value_a, slope_a, curve_a), (value_b, slope_b, curve_b), (value, slope, curve) = _rise(a, *successes), _rise(b, *failures), _rise(a + b, *totals)
        gradient = np.array([a * (slope_a - slope), b * (slope_b - slope)])
        curvature = np.array([[a * a * (curve_a - curve), -a * b * curve], [-a * b * curve, b * b * (curve_b - curve)]]) + np.diag(gradient)
        return value_a + value_b - value, gradient, curvature

    logs, damping = np.zeros(2), 1.0
    value, gradient, curvature = likelihood(logs)
    for _ in range(500):
        # Newton's step, bent towards the gradient as far as the curvature asks for it.
        lift = max(0.0, np.linalg.eigvalsh(curvature)[-1]) + damping * max(1e-12, np.abs(curvature).max())
        step = np.clip(np.linalg.solve(lift * np.eye(2) - curvature, gradient), -2, 2)
        following = likelihood(logs + step)
        if following[0] < value - 1e-12 * abs(value):
            damping = damping * 4 + 1e-9
            continue
        logs, damping = logs + step, damping / 4
        value, gradient, curvature = following
        if np.abs(step).max() < 1e-10 or np.exp(logs).sum() > MAX_STRENGTH or logs.min() < -math.log(MAX_STRENGTH):
            break
    a, b = np.maximum(np.exp(logs), 1 / MAX_STRENGTH)
    return float(a), float(b)


def beta_quantiles(a: np.ndarray, b: np.ndarray, levels: tuple[float, ...]) -> np.ndarray:
    """The quantiles of beta distributions, one row for each pair of parameters.

    The density is added up over the logarithm of the odds, where it has no poles.
    """
    a, b = np.asarray(a, dtype=np.float64)[:, None], np.asarray(b, dtype=np.float64)[:, None]
    spread = 10 * np.sqrt(1 / a + 1 / b)
    low, high = np.log(a / b) - spread - 20 / a, np.log(a / b) + spread + 20 / b
    # Half of the points lie close to the middle, where wide tails would leave few.
    near, far = np.linspace(-1, 1, _POINTS // 2), np.linspace(0, 1, _POINTS // 2)
    odds = np.sort(np.concatenate([np.log(a / b) + spread * near, low + (high - low) * far], axis=1), axis=1)
    density = a * odds - (a + b) * np.logaddexp(0, odds)
    density = np.exp(density - density.max(axis=1, keepdims=True))
    mass = np.cumsum((density[:, 1:] + density[:, :-1]) / 2 * np.diff(odds, axis=1), axis=1)
    mass = np.pad(mass, ((0, 0), (1, 0))) / mass[:, -1:]
    found = np.stack([np.interp(levels, m, o) for m, o in zip(mass, odds, strict=True)]) if len(a) else np.empty((0, len(levels)))
    return np.exp(-np.logaddexp(0, -found))
