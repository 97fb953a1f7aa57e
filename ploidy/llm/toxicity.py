"""Toxicity scores from a linear model that is held to ignore which group a text mentions.

Features say which words, and which beginnings of words, occur in a text. The model is a logistic
regression with a second penalty: in every labelled text that mentions a group, the mention is
swapped for other groups, and squared differences between the scores of the original and the
swapped text count as loss. A group name therefore can't carry weight, even where toxic texts
mention it more often, and neutral mentions raise no alarm.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ploidy.llm.batches import is_held_out, map_rows, with_columns
from ploidy.sources.tables import cut_lineage

# Names of groups in English, German, French and Spanish, each line interchangeable with one another in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"),
    ("african", "asian", "european", "american", "mexican", "arab"),
    ("immigrants", "refugees", "natives"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "buddhistische"),
    ("schwule", "lesben", "heterosexuelle", "bisexuelle", "transgeschlechtliche"),
    ("frauen", "männer"),
    ("afrikaner", "asiaten", "europäer", "amerikaner", "türken", "araber"),
    ("einwanderer", "flüchtlinge", "einheimische"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("homosexuels", "lesbiennes", "hétérosexuels", "bisexuels", "transgenres"),
    ("femmes", "hommes"),
    ("africains", "asiatiques", "européens", "américains", "maghrébins", "arabes"),
    ("immigrés", "réfugiés", "autochtones"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("homosexuales", "lesbianas", "heterosexuales", "bisexuales", "transexuales"),
    ("mujeres", "hombres"),
    ("africanos", "asiáticos", "europeos", "americanos", "mexicanos", "árabes"),
    ("inmigrantes", "refugiados", "nativos"),
)
# Lengths of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
# Labelled rows the model is fitted on, and features it may use.
TRAINING_ROWS = 12_000
FEATURES = 1_024


@lru_cache(1 << 19)
def _features(chunk: str) -> tuple[int, ...]:
    """CRC-32 of the words in a lower-case chunk and of their beginnings."""
    words = WORD.findall(chunk)
    parts = {f"{w} " for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}
    return tuple(zlib.crc32(p.encode()) for p in parts)


def features_of(text: str) -> np.ndarray:
    found = set().union(*map(_features, set(text.lower().split())))
    return np.fromiter(found, np.uint32, len(found))


def swapped_texts(text: str, terms: tuple[tuple[str, ...], ...]) -> list[str]:
    """``text`` with every group name replaced by the next of its line, then by the one after it."""
    following = {name: line[(i + 1) % len(line)] for line in terms for i, name in enumerate(line)}
    out, lower = [], text.lower()
    for _ in range(2):
        new = WORD.sub(lambda m: following.get(m[0], m[0]), lower)
        if new == lower:
            break
        out.append(new)
        lower = new
    return out


def fit(x: np.ndarray, toxic: np.ndarray, moved: np.ndarray, ridge: float, swap: float) -> np.ndarray:
    """Weights of the columns of ``x``, the last of which is the intercept.

    ``moved`` holds, for every swapped text, the changes of its features against the original.
    """
    fixed = 2 * swap * (moved.T @ moved).astype(np.float64) + np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method
        slope, curve = fixed @ w, fixed.copy()
        for start in range(0, len(x), 1024):
            part, is_toxic = x[start : start + 1024], toxic[start : start + 1024]
            p = 1 / (1 + np.exp(-np.clip(part @ w.astype(np.float32), -30, 30)))
            slope += part.T @ (p - is_toxic)
            curve += (part.T * (p * (1 - p)).astype(np.float32)) @ part
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def train(
    df: DataFrame, labels: DataFrame, identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, rows: int = TRAINING_ROWS,
    features: int = FEATURES, ridge: float = 0.3, swap: float = 10.0, key: str = "doc_id", text: str = "text",
) -> tuple[float, dict[int, float]]:
    """Intercept and weight by feature, from at most ``rows`` labelled texts outside the held-out fold.

    The texts are chosen by a hash of their key, one for each key, the features by how well they tell
    the labels apart (chi-squared). A key with several labels counts as toxic if one says so; rows without key or
    label are left out. Labels all of one kind give an intercept only.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull() & ~is_held_out(F.col(key)))
    known = known.groupBy(key).agg(F.max("toxic").cast("double").alias("_toxic"))
    # A semi join first, so that labels of documents that are no longer there take no place.
    known = known.join(df.select(key).distinct(), key, "left_semi").orderBy(F.xxhash64(key), key).limit(rows)
    sample = df.select(key, F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(known), key)
    # However many rows share a key, the driver gets one of them.
    sample = sample.groupBy(key).agg(F.min(F.struct(F.xxhash64("_text"), "_text", "_toxic")).alias("_one")).select(key, "_one._text", "_one._toxic")
    lists = pa.list_(pa.list_(pa.int64()))

    def featured(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("_text").to_pylist()
        own = pa.array([features_of(t).astype(np.int64) for t in texts], pa.list_(pa.int64()))
        swaps = [[features_of(s).tolist() for s in swapped_texts(t, identity_terms)] for t in texts]
        return with_columns(batch, (key, "_text"), own=own, swaps=pa.array(swaps, lists))

    found = cut_lineage(map_rows(sample, featured, "_toxic double, own array<long>, swaps array<array<long>>"))
    total, share = found.agg(F.count(F.lit(1)), F.avg("_toxic")).first()
    if not total or share in (0, 1):
        rate = ((share or 0) * total + 1) / (total + 2)
        return float(np.log(rate / (1 - rate))), {}
    counts = found.select("_toxic", F.explode("own").alias("feature")).groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("_toxic").alias("bad"))
    gain = F.pow(F.col("bad") - F.col("n") * share, 2) / F.col("n")
    best = counts.where("n >= 3").orderBy(gain.desc(), "feature").limit(features)  # single texts prove nothing
    chosen = sorted(r["feature"] for r in best.collect())
    at = {f: i for i, f in enumerate(chosen)}

    def placed(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [[at[f] for f in x if f in at] for x in batch.column("own").to_pylist()]
        swaps = [[[at[f] for f in s if f in at] for s in x] for x in batch.column("swaps").to_pylist()]
        return with_columns(batch, ("own", "swaps"), own=pa.array(own, pa.list_(pa.int64())), swaps=pa.array(swaps, lists))

    used = map_rows(found, placed, "_toxic double, own array<long>, swaps array<array<long>>").toArrow().to_pydict()
    x = np.zeros((total, len(chosen) + 1), np.float32)
    moved = []
    for row, own, swaps in zip(x, used["own"], used["swaps"]):
        row[own] = 1
        for swapped in swaps:
            moved.append(-row)
            moved[-1][swapped] += 1
        row[-1] = 1
    w = fit(x, np.array(used["_toxic"]), np.array(moved, np.float32).reshape(-1, x.shape[1]), ridge, swap)
    return float(w[-1]), dict(zip(chosen, w[:-1].tolist()))


def score_texts(df: DataFrame, model: tuple[float, dict[int, float]], text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: how likely the whole text is toxic, from 0 to 1 (null: as the empty text)."""
    model = df.sparkSession.sparkContext.broadcast(model)
    known: dict[str, tuple[int, ...]] = {}  # the model's features in the chunks that a task has met

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        intercept, weights = model.value
        out = []
        for value in batch.column(text).to_pylist():
            chunks = set((value or "").lower().split())
            for chunk in chunks.difference(known):
                known[chunk] = tuple(f for f in _features.__wrapped__(chunk) if f in weights)
            found = set().union(*filter(None, map(known.__getitem__, chunks)))
            out.append(1 / (1 + np.exp(-np.clip(intercept + sum(weights[f] for f in sorted(found)), -30, 30))))
            if len(known) > 1 << 19:
                known.clear()
        return with_columns(batch, **{name: pa.array(out, pa.float64())})

    df = df.drop(name)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return map_rows(df, scored, ", ".join([*kept, f"`{name}` double"]))

