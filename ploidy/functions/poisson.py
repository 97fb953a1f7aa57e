"""Lower tail of the Poisson distribution for any mean, without a sum over all counts below."""

from __future__ import annotations

from math import lgamma

import numpy as np

# Terms after which either expansion has converged for means up to about 1e9.
MAX_TERMS = 200_000


def poisson_cdf(count: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Probability that a Poisson variable with ``mean`` is at most ``count``; 1 for a mean of 0.

    This is the upper regularised gamma function at ``count + 1``. Below that point its complement is
    summed as a series, above it a continued fraction is used, so both tails keep their precision.
    """
    count, mean = np.asarray(count, float), np.asarray(mean, float)
    out = np.ones(len(mean))
    some = np.flatnonzero(mean > 0)
    a, x = count[some] + 1, mean[some]
    scale = np.exp(-x + a * np.log(x) - np.array([lgamma(v) for v in a]))
    out[some] = np.where(x < a + 1, 1 - scale * _series(a, np.minimum(x, a + 1)), scale * _fraction(a, np.maximum(x, a + 1)))
    return np.clip(out, 0, 1)


def _series(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    term = 1 / a
    total = term.copy()
    for n in range(1, MAX_TERMS):
        term = term * x / (a + n)
        total += term
        if (term <= total * 1e-16).all():
            break
    return total


def _fraction(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    b = x + 1 - a
    c, d = np.full(len(x), 1e300), 1 / b
    value = d.copy()
    for n in range(1, MAX_TERMS):
        b = b + 2
        d = 1 / (n * (a - n) * d + b)
        c = b + n * (a - n) / c
        value *= c * d
        if (np.abs(c * d - 1) <= 1e-15).all():
            break
    return value
