"""Locally weighted linear regression (Cleveland's LOWESS) in NumPy.

Used inside a grouped map where each group is one sample's bins, so the input is a few
thousand points. Tricube neighbourhood weights over the nearest ``f * n`` points, a
weighted straight-line fit per evaluated point, ``iters`` robustness passes with bisquare
weights of the residuals over six median absolute residuals, and points within ``delta``
of the last evaluated point filled by linear interpolation.
"""

from __future__ import annotations

import numpy as np


def _fit_at(x, y, i, nleft, nright, rw, xrange):
    xs = x[i]
    h = max(xs - x[nleft], x[nright] - xs)
    h9, h1 = 0.999 * h, 0.001 * h
    end = int(np.searchsorted(x, xs + h9, side="right"))
    end = max(end, nright + 1)
    xj = x[nleft:end]
    r = np.abs(xj - xs)
    w = np.where(r <= h9, np.where(r <= h1, 1.0, (1.0 - (r / h) ** 3) ** 3) if h > 0 else 1.0, 0.0)
    if rw is not None:
        w = w * rw[nleft:end]
    a = w.sum()
    if a <= 0:
        return y[i], False
    w = w / a
    if h > 0:
        a = float(np.dot(w, xj))
        b = xs - a
        c = float(np.dot(w, (xj - a) ** 2))
        if np.sqrt(c) > 0.001 * xrange:
            b = b / c
            w = w * (b * (xj - a) + 1.0)
    return float(np.dot(w, y[nleft:end])), True


def lowess_sorted(x: np.ndarray, y: np.ndarray, f: float = 2.0 / 3.0, iters: int = 3, delta: float | None = None) -> np.ndarray:
    """Fitted values for ``x`` sorted ascending (ties allowed)."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    if n < 2:
        return y.copy()
    xrange = x[-1] - x[0]
    if delta is None:
        delta = 0.01 * xrange
    ns = max(min(int(f * n + 1e-7), n), 2)
    ys = np.empty(n)
    rw = None
    for it in range(iters + 1):
        nleft, nright, last, i = 0, ns - 1, -1, 0
        while True:
            while nright < n - 1 and x[i] - x[nleft] > x[nright + 1] - x[i]:
                nleft += 1
                nright += 1
            ys[i], _ = _fit_at(x, y, i, nleft, nright, rw, xrange)
            if last < i - 1:
                denom = x[i] - x[last]
                j = np.arange(last + 1, i)
                alpha = (x[j] - x[last]) / denom
                ys[j] = alpha * ys[i] + (1.0 - alpha) * ys[last]
            last = i
            cut = x[last] + delta
            i = last + 1
            while i < n:
                if x[i] > cut:
                    break
                if x[i] == x[last]:
                    ys[i] = ys[last]
                    last = i
                i += 1
            i = max(last + 1, i - 1)
            if last >= n - 1:
                break
        res = y - ys
        if it == iters:
            break
        sc = np.abs(res).mean()
        ar = np.abs(res)
        cmad = 6.0 * np.median(ar)
        # Residuals of a perfect fit are rounding noise and say nothing about outliers.
        if cmad < max(1e-7 * sc, 1e-12 * np.abs(y).max()):
            break
        c9, c1 = 0.999 * cmad, 0.001 * cmad
        rw = np.where(ar <= c1, 1.0, np.where(ar <= c9, (1.0 - (ar / cmad) ** 2) ** 2, 0.0))
    return ys


def lowess_at(x: np.ndarray, y: np.ndarray, f: float, iters: int = 3) -> np.ndarray:
    """LOWESS fit evaluated at each input ``x`` (any order)."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    order = np.argsort(x, kind="mergesort")
    fit_sorted = lowess_sorted(x[order], y[order], f=f, iters=iters)
    out = np.empty_like(fit_sorted)
    out[order] = fit_sorted
    return out
