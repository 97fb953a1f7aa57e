"""Near-duplicate texts by SimHash: 64-bit fingerprints of word shingles that differ in a few bits.

Links are found around anchor points. The anchors are the words of a covering code, so every
fingerprint lies within the code's covering radius of one, its home. A fingerprint is copied to
every anchor that is at most ``distance`` bits farther from it than its home. If two fingerprints
differ in at most ``distance`` bits, the one farther from its home is copied to the other's home:
the way there is at most the other's way plus ``distance``. So each anchor compares the
fingerprints at home there with all copies, and no link is missed.

The code is the product of two equal codes of length 32: the affine functions of five bits, to which
quadratic terms are added as the table grows, so that the number of fingerprints at home around an
anchor stays about the same.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ploidy.llm.batches import map_rows, with_columns
from ploidy.llm.components import connected_components
from ploidy.session import ship_package
from ploidy.sources.tables import cut_lineage

SEED = 42
# Fingerprints at home around an anchor, on average.
AT_HOME = 256
# Pairs compared at once; an anchor with more is searched by common neighbours instead.
PAIRS = 1 << 22


def fingerprint(text: str, words: int) -> int:
    """Majority of the bits of the XXH64 hashes of all shingles of ``words`` words; 0 without a word.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words is one shingle.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in spans], repeat(SEED)), "<u8", n)
    octets = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(8) * 256
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256)
    ones = counts @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view("<u8")[0])


def codebook(dimension: int) -> np.ndarray:
    """The 2**dimension words of the half code, 6 to 16."""
    points = np.arange(32)
    bits = [(points >> i) & 1 for i in range(5)]
    quadratic = [bits[i] & bits[j] for i, j in combinations(range(5), 2)]
    rows = [np.ones(32, np.int64), *bits, *quadratic][:dimension]
    generators = [int((row.astype(np.uint64) << points.astype(np.uint64)).sum()) for row in rows]
    words = np.zeros(1, np.uint32)
    for g in generators:
        words = np.concatenate([words, words ^ np.uint32(g)])
    return words


def anchors_of(prints: np.ndarray, words: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the fingerprint, anchor and whether it is the home, for every copy to make."""
    low = np.bitwise_count((prints & np.uint64(0xFFFFFFFF)).astype(np.uint32)[:, None] ^ words)
    high = np.bitwise_count((prints >> np.uint64(32)).astype(np.uint32)[:, None] ^ words)
    homes = low.argmin(axis=1) * len(words) + high.argmin(axis=1)
    low, high = low - low.min(axis=1, keepdims=True), high - high.min(axis=1, keepdims=True)
    row, a = np.nonzero(low <= distance)
    other, b = np.nonzero(high <= distance)
    count = np.bincount(other, minlength=len(prints))
    first = np.cumsum(count) - count
    times = count[row]  # every near word of the lower half meets every near word of the upper half
    left = np.repeat(np.arange(len(row)), times)
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + first[row[left]]
    close = low[row[left], a[left]].astype(int) + high[row[left], b[right]] <= distance
    left, right = left[close], right[close]
    anchors = a[left] * len(words) + b[right]
    return row[left], anchors, anchors == homes[row[left]]


def _labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index of each index's component under the links ``a``-``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (jumped := new[new]).tolist() != new.tolist():
            new = jumped
        if (new == label).all():
            return label
        label = new


def links_at_anchor(prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``distance`` bits do, one for each at most."""
    own = np.flatnonzero(home)
    a, b = [], []
    if len(own) * len(prints) <= PAIRS or distance != 2:
        step = max(1, PAIRS // len(prints))
        for start in range(0, len(own), step):
            rows = own[start : start + step]
            i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints) <= distance)
            label = _labels(len(prints), np.concatenate([rows[i], *a]), np.concatenate([j, *b]))
            a, b = [np.flatnonzero(label != np.arange(len(prints)))], [label[label != np.arange(len(prints))]]
    else:
        # Two fingerprints differ in at most two bits if one flip of each, or none, makes them equal.
        flips = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])
        parts = -(-len(prints) * 65 // PAIRS)
        for part in range(parts):
            points, owners = [], []
            for flip in flips:
                point = prints ^ flip
                chosen = np.flatnonzero((point * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts) == part)
                points.append(point[chosen])
                owners.append(chosen)
            points, owners = np.concatenate(points), np.concatenate(owners)
            order = np.argsort(points, kind="stable")
            same = np.flatnonzero(points[order][1:] == points[order][:-1])
            label = _labels(len(prints), np.concatenate([owners[order[same]], *a]), np.concatenate([owners[order[same + 1]], *b]))
            a, b = [np.flatnonzero(label != np.arange(len(prints)))], [label[label != np.arange(len(prints))]]
    return (np.concatenate(a), np.concatenate(b)) if a else (own[:0], own[:0])


def with_fingerprints(df: DataFrame, words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by its fingerprint as a signed 64-bit integer (null: as the empty text)."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(t or "", words) for t in batch.column(text).to_pylist()]
        return with_columns(batch, (text,), **{name: pa.array(np.array(found, np.uint64).view(np.int64))})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in (text, name)]
    return map_rows(df.drop(name) if name != text else df, hashed, ", ".join([*kept, f"`{name}` long"]))


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` among the distinct fingerprints in column ``fingerprint``."""
    spark = prints.sparkSession
    ship_package(spark)
    dimension, total = 6, prints.count()
    while 4**dimension * AT_HOME < total and dimension < 16:
        dimension += 1

    def copies(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        row, anchor, home = anchors_of(found.view(np.uint64), codebook(dimension), distance)
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(found[row]), pa.array(home)], ["anchor", "fingerprint", "home"])

    def compare(group: pa.Table) -> pa.Table:
        found = group.column("fingerprint").to_numpy()
        a, b = links_at_anchor(found.view(np.uint64), group.column("home").to_numpy(), distance)
        return pa.table({"a": found[a], "b": found[b]})

    copied = map_rows(prints.select("fingerprint"), copies, "anchor long, fingerprint long, home boolean", rows=max(1, 2**20 >> dimension))
    return copied.groupBy("anchor").applyInArrow(compare, "a long, b long")


def near_duplicates(df: DataFrame, words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the
    smallest key that can be reached over links, the row's own included. Null and empty texts have
    fingerprint 0 and are linked like any other; a null key counts as the largest. ``text_hash``
    tells rows of one key apart, and ``component``, the smallest fingerprint that can be reached,
    tells groups apart whose smallest keys are equal or null.
    """
    rows = df.select(F.col(key), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text"))
    rows = cut_lineage(with_fingerprints(rows, words, "_text"))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min(key).alias("_least")))
    nodes = connected_components(linked_fingerprints(distinct, distance), "a", "b")
    groups = distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("_least").alias("component_id"))
    by_print = groups.join(least, "component").select("fingerprint", "component", "component_id")
    return rows.join(by_print, "fingerprint").select(key, "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each(df: DataFrame, words: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without near-duplicates: of every component, one row with the smallest key stays."""
    found = near_duplicates(df, words, distance, key, text)
    kept = found.groupBy("component").agg(F.min(F.struct(F.coalesce(F.col(key), F.lit(2**63 - 1)).alias("k"), "text_hash")).alias("_kept"))
    kept = kept.select(F.col("_kept.k").alias("_k"), F.col("_kept.text_hash").alias("_h")).distinct()
    rows = df.withColumn("_k", F.coalesce(F.col(key), F.lit(2**63 - 1))).withColumn("_h", F.xxhash64(text))
    return rows.join(kept, ["_k", "_h"], "left_semi").dropDuplicates(["_k", "_h"]).drop("_k", "_h")
