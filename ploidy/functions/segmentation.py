"""Per-group NumPy helpers for copy-number segmentation.

* ``smooth_outliers``: pull single-bin outliers back toward their neighbourhood.
* ``cbs``: circular binary segmentation with a permutation test (Olshen et al. 2004), which for long
  inputs is left to short arcs, so time and memory grow little faster than the number of bins.
* ``merge_short`` and ``sd_undo``: the two iterative segment-merging passes.

Each call sees one sample (or one arm of one sample), so inputs are bounded by the
size of the bin set, never by the number of reads.
"""

from __future__ import annotations

import zlib
from math import erf, pi, sqrt

import numpy as np

MAD_SCALE = 1.4826
# From so many points on, arcs of more than SHORT_ARC points are judged by the tail approximation.
LONG_INPUT, SHORT_ARC = 200, 25


def robust_noise(values: np.ndarray) -> float:
    """Scaled MAD of first differences over sqrt(2): the per-bin noise of a profile."""
    v = np.asarray(values, dtype=float)
    if len(v) < 2:
        return float("nan")
    d = np.diff(v)
    return float(MAD_SCALE * np.median(np.abs(d - np.median(d))) / np.sqrt(2.0))


def smooth_outliers(x: np.ndarray, sd: float, region: int = 10, outlier_sd: float = 4.0, smooth_sd: float = 2.0) -> np.ndarray:
    """A value above every neighbour within ``region`` by more than ``outlier_sd * sd`` (or
    below every neighbour by as much) is replaced by the neighbourhood median plus (minus)
    ``smooth_sd * sd``."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    out = x.copy()
    if n < 2 or not np.isfinite(sd) or sd <= 0:
        return out
    for i in range(n):
        lo, hi = max(0, i - region), min(n, i + region + 1)
        nb = np.concatenate([x[lo:i], x[i + 1:hi]])
        if len(nb) == 0:
            continue
        med = np.median(x[lo:hi])
        if x[i] > nb.max() + outlier_sd * sd:
            out[i] = med + smooth_sd * sd
        elif x[i] < nb.min() - outlier_sd * sd:
            out[i] = med - smooth_sd * sd
    return out


def group_seed(seed: int, *keys: str) -> int:
    """Deterministic seed for one group, independent of partitioning and task order."""
    return (seed * 1_000_003 + zlib.crc32("\x1f".join(keys).encode("utf-8"))) % (2**32)


def _max_arc_stat(c: np.ndarray, min_width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For cumulative sums ``c`` (shape [m, n+1], centred data), the largest standardised
    arc statistic per row and its arc (i, j): the arc holds points i..j-1."""
    m, n1 = c.shape
    n = n1 - 1
    i_idx, j_idx = np.triu_indices(n1, k=1)
    k = j_idx - i_idx
    ok = (k >= min_width) & (k <= n - 1)
    left, right = i_idx, n - j_idx
    ok &= ((left == 0) | (left >= min_width)) & ((right == 0) | (right >= min_width))
    ok &= (n - k) >= min_width
    i_idx, j_idx, k = i_idx[ok], j_idx[ok], k[ok]
    if len(k) == 0:
        return np.zeros(m), np.zeros(m, dtype=int), np.zeros(m, dtype=int)
    scale = np.sqrt(n / (k * (n - k)).astype(float))
    stat = np.abs(c[:, j_idx] - c[:, i_idx]) * scale
    best = stat.argmax(axis=1)
    return stat[np.arange(m), best], i_idx[best], j_idx[best]


def _arc_scale(k: np.ndarray, n: int) -> np.ndarray:
    """Turns the sum over an arc of ``k`` of ``n`` centred points into units of their standard deviation."""
    return np.sqrt(n / (k * (n - k)).astype(float))


def best_arc(c: np.ndarray, min_width: int) -> tuple[float, int, int]:
    """What ``_max_arc_stat`` finds for one row of cumulative sums, without a list of all arcs.

    Cut points are put into blocks of about the square root of their number. The lowest and highest sums
    of two blocks bound every arc between them, so pairs of blocks are looked at from the highest bound
    down, until no bound is above the best arc found.
    """
    n = len(c) - 1
    size = max(16, int(np.sqrt(n)))
    first = np.arange(0, n + 1, size)
    last = np.minimum(first + size, n + 1) - 1
    low, high = np.minimum.reduceat(c, first), np.maximum.reduceat(c, first)
    a, b = np.triu_indices(len(first))
    gap = np.maximum(high[b] - low[a], high[a] - low[b])
    shortest, longest = np.maximum(first[b] - last[a], min_width), np.minimum(last[b] - first[a], n - min_width)
    # The scale is largest at one of the ends.
    possible = np.flatnonzero(shortest <= longest)
    bound = gap[possible] * np.maximum(_arc_scale(shortest[possible], n), _arc_scale(longest[possible], n))
    best = (0.0, 0, 0)
    for at in np.argsort(-bound, kind="stable"):
        if bound[at] <= best[0]:
            break
        i = np.arange(first[a[possible[at]]], last[a[possible[at]]] + 1)[:, None]
        j = np.arange(first[b[possible[at]]], last[b[possible[at]]] + 1)[None]
        k = j - i
        fits = (k >= min_width) & (n - k >= min_width) & ((i == 0) | (i >= min_width)) & ((j == n) | (n - j >= min_width))
        stat = np.where(fits, np.abs(c[j] - c[i]) * _arc_scale(np.where(fits, k, 1), n), 0.0)
        top = int(stat.argmax())
        if stat.flat[top] > best[0]:
            best = float(stat.flat[top]), int(i[top // stat.shape[1], 0]), int(j[0, top % stat.shape[1]])
    return best


def long_arc_tail(stat: float, n: int, shortest: int, points: int = 200) -> float:
    """Chance that noise alone gives a statistic of ``stat`` on any arc that is, like its complement, ``shortest`` or longer.

    Siegmund's approximation for the maximum of a Brownian bridge's increments (Venkatraman and Olshen 2007).
    """
    edge = shortest / n
    t = edge + (np.arange(points) + 0.5) * (1 - 2 * edge) / points
    x = stat / np.sqrt(n * t * (1 - t)) / 2
    below = np.array([0.5 * (1 + erf(v / sqrt(2))) for v in x])
    density = lambda v: np.exp(-v * v / 2) / sqrt(2 * pi)
    overshoot = (below - 0.5) / x / (x * below + density(x))
    return float(0.5 * stat**3 * density(stat) * np.mean(overshoot**2 / (t * t * (1 - t))) * (1 - 2 * edge))


def _short_arc_max(rows: np.ndarray, min_width: int) -> np.ndarray:
    """Largest statistic per row of centred points over arcs on the circle of at most ``SHORT_ARC`` points."""
    n = rows.shape[1]
    c = np.cumsum(np.concatenate([np.zeros((len(rows), 1)), rows, rows[:, :SHORT_ARC]], axis=1), axis=1)
    return np.max([np.abs(c[:, k : n + k] - c[:, :n]).max(axis=1) * _arc_scale(np.array(k), n) for k in range(min_width, SHORT_ARC + 1)], axis=0)


def _find_change(x: np.ndarray, alpha: float, nperm: int, min_width: int, rng: np.random.Generator):
    """The arc that differs most from the rest, if permutations say that noise alone hardly ever gives one like it.

    For long inputs only short arcs are permuted; the tail approximation covers the others.
    """
    n = len(x)
    if n < 2 * min_width:
        return None
    xc = x - x.mean()
    if np.allclose(xc, 0):
        return None
    c = np.concatenate([[0.0], np.cumsum(xc)])
    long = n >= LONG_INPUT
    obs, i, j = best_arc(c, min_width) if long else (v[0] for v in _max_arc_stat(c[None, :], min_width))
    if obs <= 0:
        return None
    if long:
        noise = max(float(xc @ xc) - obs * obs, 1e-300) / (n - 2)
        alpha -= long_arc_tail(obs / sqrt(noise), n, SHORT_ARC + 1)
        if alpha < 0:
            return None
    limit = int(np.floor(alpha * nperm))
    exceed, done = 0, 0
    block = max(1, min(nperm, 2_000_000 // n if long else max(10, 2_000_000 // (n + 1) ** 2)))
    while done < nperm:
        m = min(block, nperm - done)
        perms = rng.permuted(np.broadcast_to(xc, (m, n)), axis=1)
        if long:
            stat = _short_arc_max(perms, min_width)
        else:
            stat, _, _ = _max_arc_stat(np.concatenate([np.zeros((m, 1)), np.cumsum(perms, axis=1)], axis=1), min_width)
        exceed += int((stat >= obs - 1e-12).sum())
        done += m
        if exceed > limit:
            return None
    return int(i), int(j)


def cbs(x: np.ndarray, alpha: float = 0.02, nperm: int = 1000, min_width: int = 2, seed: int = 25) -> list[tuple[int, int]]:
    """Circular binary segmentation: half-open index ranges of constant-mean segments."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n == 0:
        return []
    rng = np.random.default_rng(seed)
    out: list[tuple[int, int]] = []
    stack = [(0, n)]
    while stack:
        s, e = stack.pop()
        found = _find_change(x[s:e], alpha, nperm, min_width, rng)
        if found is None:
            out.append((s, e))
            continue
        i, j = found
        for a, b in ((s, s + i), (s + i, s + j), (s + j, e)):
            if b > a:
                stack.append((a, b))
    return sorted(out)


def _mean_over(values: np.ndarray, start: int, end: int) -> float:
    """Mean of non-missing values over 1-based rows start..end; NaN when none remain."""
    v = values[start - 1:end]
    v = v[np.isfinite(v)]
    return float(v.mean()) if len(v) else float("nan")


def sd_undo(segs: list[dict], values: np.ndarray, noise: float, undo: float = 0.5) -> list[dict]:
    """Join neighbouring same-arm segments whose means differ by less than ``undo * noise``,
    smallest difference first (earliest on ties), until no such pair remains.

    ``segs`` are dicts with chrom_arm, loc_start, loc_end, num_mark, seg_mean, seg_start,
    seg_end in order; ``values`` are per good row (1-based rows index it from 1).
    """
    segs = [dict(s) for s in segs]
    if not np.isfinite(noise):
        return segs
    limit = undo * noise
    while True:
        best, best_gap = -1, None
        for k in range(len(segs) - 1):
            a, b = segs[k], segs[k + 1]
            if a["chrom_arm"] != b["chrom_arm"]:
                continue
            gap = abs(a["seg_mean"] - b["seg_mean"])
            if not np.isfinite(gap) or gap >= limit:
                continue
            if best_gap is None or gap < best_gap:
                best, best_gap = k, gap
        if best < 0:
            return segs
        a, b = segs[best], segs[best + 1]
        merged = dict(a)
        merged["loc_end"] = b["loc_end"]
        merged["seg_end"] = b["seg_end"]
        merged["num_mark"] = a["num_mark"] + b["num_mark"]
        merged["seg_mean"] = _mean_over(values, merged["seg_start"], merged["seg_end"])
        segs[best:best + 2] = [merged]


def _absorb(segs: list[dict], victim: int, into: int, values: np.ndarray) -> int:
    """Merge segment ``victim`` into its neighbour ``into``; returns the merged index."""
    v, t = segs[victim], dict(segs[into])
    if into < victim:
        t["loc_end"], t["seg_end"] = v["loc_end"], v["seg_end"]
    else:
        t["loc_start"], t["seg_start"] = v["loc_start"], v["seg_start"]
    t["num_mark"] = v["num_mark"] + t["num_mark"]
    t["seg_mean"] = _mean_over(values, t["seg_start"], t["seg_end"])
    lo = min(victim, into)
    segs[lo:lo + 2] = [t]
    return lo


def merge_short(segs: list[dict], values: np.ndarray, noise: float, min_width: int = 4, undo: float = 0.5) -> list[dict]:
    """Remove segments with fewer than ``min_width`` bins, smallest (then flattest) first.

    The first segment merges right and the last left. Otherwise a segment whose right
    neighbour is on another arm merges left, one whose left neighbour is on another arm
    merges right, and one with both neighbours on its arm merges into the neighbour with
    the nearer mean (ties go right); only in that last case the merged segment is then
    compared with the segment on the far side of the removed one and joined to it when
    their means differ by less than ``undo * noise``.
    """
    segs = [dict(s) for s in segs]
    limit = undo * noise if np.isfinite(noise) else -np.inf
    while len(segs) > 1:
        order = sorted(range(len(segs)), key=lambda k: (segs[k]["num_mark"], abs(segs[k]["seg_mean"]) if np.isfinite(segs[k]["seg_mean"]) else np.inf, k))
        k = order[0]
        if segs[k]["num_mark"] >= min_width:
            break
        arm = segs[k]["chrom_arm"]
        if k == 0:
            _absorb(segs, 0, 1, values)
            continue
        if k == len(segs) - 1:
            _absorb(segs, k, k - 1, values)
            continue
        left, right = segs[k - 1], segs[k + 1]
        if right["chrom_arm"] != arm:
            _absorb(segs, k, k - 1, values)
            continue
        if left["chrom_arm"] != arm:
            _absorb(segs, k, k + 1, values)
            continue
        m = segs[k]["seg_mean"]
        dl, dr = abs(m - left["seg_mean"]), abs(m - right["seg_mean"])
        if dl < dr:
            at = _absorb(segs, k, k - 1, values)
            other = at + 1
        else:
            at = _absorb(segs, k, k + 1, values)
            other = at - 1
        if 0 <= other < len(segs) and segs[other]["chrom_arm"] == segs[at]["chrom_arm"]:
            if abs(segs[at]["seg_mean"] - segs[other]["seg_mean"]) < limit:
                first, second = min(at, other), max(at, other)
                a, b = segs[first], segs[second]
                merged = dict(a)
                merged["loc_end"], merged["seg_end"] = b["loc_end"], b["seg_end"]
                merged["num_mark"] = a["num_mark"] + b["num_mark"]
                merged["seg_mean"] = _mean_over(values, merged["seg_start"], merged["seg_end"])
                segs[first:second + 1] = [merged]
    return segs


def join_alike(x: np.ndarray, pieces: list[tuple[int, int]], limit: float) -> list[tuple[int, int]]:
    """Join neighbouring index ranges whose medians of ``x`` are less than ``limit`` apart.

    The pair with the smallest gap goes first, the earliest one among gaps within 1e-9 of it. A
    missing ``limit`` joins nothing.
    """
    pieces = list(pieces)
    levels = [float(np.median(x[a:b])) for a, b in pieces]
    while len(pieces) > 1:
        gaps = np.abs(np.diff(levels))
        if not gaps.min() < limit:
            break
        k = int(np.argmax(gaps <= gaps.min() + 1e-9))
        pieces[k : k + 2] = [(pieces[k][0], pieces[k + 1][1])]
        levels[k : k + 2] = [float(np.median(x[slice(*pieces[k])]))]
    return pieces
