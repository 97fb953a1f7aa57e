"""Text quality learned from trusted good texts and unlabelled ones, without any bad examples.

Unlabelled texts are a mixture of good and bad. With the share of good ones among them, the class
prior, the risk of a classifier on bad texts follows from its risks on unlabelled and on good texts.
That difference can't be negative for any real mixture, so training holds it at zero or above and
doesn't fit the noise below (non-negative unbiased risk).

The prior is estimated first: a plain classifier tells good from unlabelled texts, and on texts it
wasn't fitted on, the part of the unlabelled that scores high, over the same part of the good, comes
nearest to the prior where no bad text scores that high.

A text is described by a few measures of its characters, words and lines, each cut into ranges.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ploidy.llm.batches import is_held_out, map_rows, with_columns

# Texts of each kind, good and unlabelled, that the model is fitted on.
TRAINING_ROWS = 10_000
# Ranges that the values of a measure are cut into.
RANGES = 16

LETTER, UPPER, DIGIT, SPACE, STOP, OTHER = range(6)
KINDS = np.full(256, OTHER)
KINDS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = LETTER  # bytes of other letters are 128 or more
KINDS[ord("A") : ord("Z") + 1] = UPPER
KINDS[ord("0") : ord("9") + 1] = DIGIT
KINDS[[*b" \t\n\r\v\f"]] = SPACE
KINDS[[*b".,;:'\"-()?"]] = STOP

MEASURES = 10


def measures_of(text: str) -> list[float]:
    """What the model sees of a text: shares of kinds of characters, and how words and lines repeat."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(KINDS[raw], minlength=6) / max(len(raw), 1)
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n = len(words)
    varied = np.log(len(counts)) / np.log(n) if n > 1 else 1.0
    return [
        *kinds.tolist(),
        varied,
        max(counts.values(), default=0) / max(n, 1),
        len(set(lines)) / len(lines),
        sum(map(len, counts)) / max(len(counts), 1),
    ]


@dataclass
class QualityModel:
    """Cuts between the ranges of every measure, a weight for every range, and the estimated prior."""

    cuts: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return _likely(_ranges(measures, self.cuts) @ self.weights + self.intercept)


def _likely(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _ranges(measures: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For every cut, whether the measure lies above it."""
    return (measures[:, :, None] > cuts[None]).reshape(len(measures), -1).astype(float)


def _descend(x: np.ndarray, slope: Callable[[np.ndarray], np.ndarray], steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Weights by gradient descent with steps of adapted size (Adam)."""
    w, first, second = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        g = slope(w) + ridge * w
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of both by a classifier that tells them apart.

    Of all score limits, the one counts where the ratio of the two shares above it is smallest, with a
    margin for chance that keeps limits reached by few texts from winning.
    """
    limits = np.unique(np.concatenate([good, unlabelled]))
    above = lambda s: 1 - np.searchsorted(np.sort(s), limits) / len(s)
    of_good, of_unlabelled = above(good), above(unlabelled)
    chance = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((of_unlabelled + chance) / np.maximum(of_good, 1e-12))
    return float(np.clip(of_unlabelled[best] / of_good[best], 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray, ranges: int = RANGES) -> QualityModel:
    """Model from the measures of good and of unlabelled texts, one row for each."""
    cuts = np.quantile(np.concatenate([good, unlabelled]), np.linspace(0, 1, ranges + 1)[1:-1], axis=0).T
    one = lambda m: np.column_stack([_ranges(m, cuts), np.ones(len(m))])
    g, u = one(good), one(unlabelled)

    def against(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = np.concatenate([a, b])
        return _descend(both, lambda w: a.T @ (_likely(a @ w) - 1) / len(a) / 2 + b.T @ _likely(b @ w) / len(b) / 2)

    # Each half is scored by a classifier fitted on the other.
    halves = [(g[::2], u[::2], g[1::2], u[1::2]), (g[1::2], u[1::2], g[::2], u[::2])]
    prior = float(np.mean([estimate_prior(_likely(c @ w), _likely(d @ w)) for a, b, c, d in halves for w in [against(a, b)]]))

    def slope(w: np.ndarray) -> np.ndarray:
        p, q = _likely(g @ w), _likely(u @ w)
        # Logistic losses: -log(p) for a good text, -log(1 - p) for a bad one.
        bad_risk = -np.log1p(-np.minimum(q, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        of_bad = u.T @ q / len(u) - prior * g.T @ p / len(g)
        # Below zero the risk on bad texts is overfitted: go back up instead of further down.
        return prior * g.T @ (p - 1) / len(g) + of_bad if bad_risk >= 0 else -of_bad

    w = _descend(g, slope)
    return QualityModel(cuts, w[:-1], float(w[-1]), prior)


def train(df: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on at most ``rows`` good and as many unlabelled texts, chosen by a hash, all outside the held-out fold.

    Good are texts whose key has the label 1 and no other; every other text counts as unlabelled,
    whatever its label. Equal rows count once. Without two texts of each kind there is nothing to learn:
    every text then scores 0.5.
    """
    known = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("_label")).where("_label = 1")
    mark = F.xxhash64(key, text)
    keys = df.where(~is_held_out(F.col(key))).select(key, mark.alias("_mark")).distinct().join(known, key, "left")
    keys = keys.select("_mark", F.col("_label").isNotNull().alias("_good"))
    first = lambda kind: keys.where(kind).orderBy("_mark").limit(rows)
    chosen = first(F.col("_good")).unionByName(first(~F.col("_good")))  # at most twice ``rows`` numbers
    texts = df.select(mark.alias("_mark"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_mark").dropDuplicates(["_mark"])

    def measured(batch: pa.RecordBatch) -> pa.RecordBatch:
        return with_columns(batch, ("_mark", "_text"), measures=pa.array([measures_of(t or "") for t in batch.column("_text").to_pylist()], pa.list_(pa.float64())))

    found = map_rows(texts, measured, "_good boolean, measures array<double>").toArrow()
    is_good = np.array(found.column("_good").to_pylist(), bool)
    values = np.array(found.column("measures").to_pylist(), float).reshape(-1, MEASURES)
    if min(is_good.sum(), (~is_good).sum()) < 2:
        return QualityModel(np.zeros((MEASURES, 1)), np.zeros(MEASURES), 0.0, 0.5)
    return fit(values[is_good], values[~is_good])


def score_texts(df: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, replacing a column of that name: how likely the whole text is good, from 0 to 1 (null: as the empty text)."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        measures = np.array([measures_of(t or "") for t in batch.column(text).to_pylist()]).reshape(-1, MEASURES)
        return with_columns(batch, **{name: pa.array(shared.value.scores(measures))})

    df = df.drop(name)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return map_rows(df, scored, ", ".join([*kept, f"`{name}` double"]))
