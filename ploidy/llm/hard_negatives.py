"""Hard negatives: for an anchor and each of its positives, rows of other labels that score nearly as high.

Scores are inner products. Rows are dealt to shards and, within a shard, to buckets of like length,
the longest first. For every coordinate a bucket holds the list of its rows sorted by that coordinate
of the unit vectors. A score of at least ``t`` needs an angle to the anchor whose cosine is at least
``t`` over the lengths, and such a vector can't differ much from the anchor in any one coordinate. So
the anchor's largest coordinates each give a range in their list; only rows in all these ranges are
compared with the anchor. As good rows are found, ``t`` rises and the ranges get narrower. The bounds
are exact: nothing is missed.

Every shard is read by one task, which keeps it and lets the anchors stream by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ploidy.session import ship_package
from ploidy.sources.tables import cut_lineage

# Components of all vectors in a shard, 8,192 vectors of 64 dimensions, and rows in a bucket.
SHARD_VALUES, BUCKET_ROWS = 1 << 19, 2_048
# Coordinates of an anchor whose lists are looked at.
FOCUS = 4
# A look at these coordinates of one row takes about as long as multiplying so many components in a row.
LOOK_VALUES = 256


class Bucket:
    """Vectors of like length with their sorted coordinate lists."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, order: np.ndarray):
        self.keys, self.labels, self.vectors, self.order = keys, labels, vectors, order
        lengths = np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
        self.longest = lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.sorted = np.take_along_axis(self.unit.T, order, axis=1)

    def candidates(self, unit: np.ndarray, cosine: float, most: int | None = None) -> np.ndarray | None:
        """Rows whose cosine to ``unit`` may reach ``cosine``; None if every list leaves more than ``most`` rows."""
        most = len(self.keys) if most is None else most
        if cosine <= -1:
            return np.arange(len(self.keys)) if len(self.keys) <= most else None
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own, angle = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(min(cosine, 1))
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle, 0)) + 1e-9
        spans = [(self.sorted[f].searchsorted(a), self.sorted[f].searchsorted(b, "right")) for f, a, b in zip(focus, low, high)]
        first = min(range(len(spans)), key=lambda i: spans[i][1] - spans[i][0])
        if spans[first][1] - spans[first][0] > most:
            return None
        rows = self.order[focus[first], slice(*spans[first])]
        near = self.unit[rows[:, None], focus]
        return rows[((near >= low) & (near <= high)).all(axis=1)]


def best_rows(
    buckets: list[Bucket], anchor: np.ndarray, wanted: Callable[[Bucket, np.ndarray], np.ndarray], bands: list[tuple[float, float]], count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every band of scores, its ends included, keys and scores of the ``count`` best rows in it.

    ``wanted`` says which rows of a bucket may be found at all. Ties go to the smaller key.
    """
    length = float(np.sqrt(anchor @ anchor))
    unit = anchor / max(length, 1e-300)
    best = [(np.array([], np.int64), np.array([]))] * len(bands)
    for bucket in buckets:
        bars = [max(least, scores[-1]) if len(scores) == count else least for (least, _), (_, scores) in zip(bands, best)]
        reach = length * bucket.longest
        if min(bars) > 0 and min(bars) > reach * (1 + 1e-9):
            break  # later buckets are shorter
        # Only a positive bar bounds the angle for every length in the bucket.
        cosine = min(bars) / reach - 1e-9 if min(bars) > 0 else -1
        rows = bucket.candidates(unit, cosine, most=bucket.vectors.size // LOOK_VALUES)
        if rows is None:
            found = bucket.vectors @ anchor
            rows = np.flatnonzero(found >= min(bars))
            found = found[rows]
        else:  # copying most of the vectors would take longer than multiplying all of them
            found = bucket.vectors[rows] @ anchor if 4 * len(rows) < len(bucket.keys) else (bucket.vectors @ anchor)[rows]
        may = wanted(bucket, rows)
        rows, found = rows[may], found[may]
        for i, (bar, (_, most)) in enumerate(zip(bars, bands)):
            fits = np.flatnonzero((found >= bar) & (found <= most))
            if len(fits) > count:  # only the best are sorted, with all that equal the last of them
                fits = fits[found[fits] >= np.partition(found[fits], -count)[-count]]
            if len(fits):
                keys, scores = np.concatenate([best[i][0], bucket.keys[rows[fits]]]), np.concatenate([best[i][1], found[fits]])
                top = np.lexsort((keys, -scores))[:count]
                best[i] = keys[top], scores[top]
    return best


def usable_rows(df: DataFrame, key: str, label: str, vector: str, scale: float) -> DataFrame:
    """``key``, ``label`` and the scaled, floored ``vector`` of all rows that take part; one row for each key."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    one = F.min(F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"))).alias("one")
    return rows.groupBy(F.col(key).cast("long").alias("key")).agg(one).select("key", "one.*").withColumn("dimension", F.size("vector"))


def _sharded(rows: DataFrame, shard_values: int) -> tuple[DataFrame, DataFrame]:
    """One row for every bucket of a shard, and the dimension of every shard. A shard has one dimension."""
    sizes = rows.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"))
    shards = F.ceil(F.col("n") * F.col("dimension") / shard_values)
    before = F.sum("shards").over(Window.orderBy("dimension")) - F.col("shards")  # one row for each dimension
    sizes = sizes.withColumn("shards", shards).select("dimension", "shards", before.alias("before"))
    dealt = rows.join(F.broadcast(sizes), "dimension").withColumn("shard", (F.col("before") + F.pmod(F.xxhash64("key"), F.col("shards"))).cast("int"))

    def build(group: pa.Table) -> pa.Table:
        dimension, shard = group.column("dimension")[0].as_py(), group.column("shard")[0].as_py()
        keys, labels = group.column("key").to_numpy(), group.column("label").to_numpy()
        vectors = np.array(group.column("vector").combine_chunks().flatten()).reshape(-1, dimension)
        longest = np.lexsort((keys, -np.einsum("nd,nd->n", vectors, vectors)))
        out = []
        for start in range(0, len(keys), BUCKET_ROWS):
            rows = longest[start : start + BUCKET_ROWS]
            x = vectors[rows]
            unit = x / np.maximum(np.sqrt(np.einsum("nd,nd->n", x, x)), 1e-300)[:, None]
            order = np.argsort(unit.T, axis=1, kind="stable").astype(np.int32)
            out.append({"shard": shard, "bucket": start // BUCKET_ROWS, "keys": keys[rows], "labels": labels[rows], "vectors": x.ravel(), "lists": order.ravel()})
        return pa.Table.from_pylist(out, pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("keys", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.list_(pa.float64())), ("lists", pa.list_(pa.int32()))]))

    buckets = dealt.groupBy("shard").applyInArrow(build, "shard int, bucket int, keys array<long>, labels array<long>, vectors array<double>, lists array<int>")
    return cut_lineage(buckets), sizes.select("dimension", F.explode(F.sequence("before", F.col("before") + F.col("shards") - 1).cast("array<int>")).alias("shard"))


def _ask_all(buckets: DataFrame, shards: DataFrame, anchors: DataFrame, ask: Callable[[list[Bucket], dict], Iterator[tuple]], schema: pa.Schema, returns: str) -> DataFrame:
    """The rows that ``ask`` yields for every anchor and shard of its dimension.

    A shard's buckets come before the anchors in its partition, so a task holds one shard and a batch of anchors.
    """
    # At most one row for each shard.
    asked = anchors.join(F.broadcast(shards), "dimension").select("shard", F.struct(*anchors.columns).alias("anchor"))
    both = buckets.unionByName(asked, allowMissingColumns=True)
    both = both.repartitionById(max(1, shards.count()), "shard").sortWithinPartitions("shard", F.col("anchor").isNotNull(), "bucket")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Bucket] = []
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                column = lambda name: batch.column(name)[i]
                if column("bucket").is_valid:
                    if column("bucket").as_py() == 0:
                        held = []
                    keys = column("keys").values.to_numpy()
                    vectors = column("vectors").values.to_numpy().reshape(len(keys), -1)
                    held.append(Bucket(keys, column("labels").values.to_numpy(), vectors, column("lists").values.to_numpy().reshape(-1, len(keys))))
                else:
                    found += ask(held, column("anchor").as_py())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema)

    return both.mapInArrow(stream, returns)


def _first(rows: DataFrame, groups: list[str], score: str, key: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(score), key))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def mine(
    df: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: float = 256,
    positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives`` of the same label.

    Components are scaled and floored first, so scores are whole numbers and don't depend on the order
    of additions (below 2**53). A negative has another label and scores from ``lowest`` to ``highest``
    percent of the positive. Higher scores come first, ties by smaller key. Rows without key, label or
    vector, or with a component that is null or not finite, take no part; of several rows with one key,
    that with the smallest label and vector counts. Vectors of different dimensions aren't compared.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    ship_package(df.sparkSession)
    rows = cut_lineage(usable_rows(df, key, label, vector, scale))
    buckets, shards = _sharded(rows, shard_values)
    shards = cut_lineage(shards)
    anchors = rows.withColumnRenamed("key", key).where(is_anchor).withColumnRenamed(key, "key")
    whole = [("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())]

    def nearest(held: list[Bucket], anchor: dict) -> Iterator[tuple]:
        same = lambda bucket, near: (bucket.labels[near] == anchor["label"]) & (bucket.keys[near] != anchor["key"])
        for found, score in zip(*best_rows(held, np.array(anchor["vector"]), same, [(-np.inf, np.inf)], positives)[0]):
            yield anchor["key"], int(found), int(score)

    found = _ask_all(buckets, shards, anchors, nearest, pa.schema(whole), "anchor_id long, positive_id long, positive_score long")
    pairs = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank")
    lists = pairs.groupBy(F.col("anchor_id").alias("key")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = cut_lineage(anchors.join(lists, "key"))

    def hard(held: list[Bucket], anchor: dict) -> Iterator[tuple]:
        other = lambda bucket, near: bucket.labels[near] != anchor["label"]
        # The least and the greatest whole number within the percentages.
        bands = [(-(-lowest * p["positive_score"] // 100), highest * p["positive_score"] // 100) for p in anchor["positives"]]
        for positive, best in zip(anchor["positives"], best_rows(held, np.array(anchor["vector"]), other, bands, negatives)):
            for negative, reached in zip(*best):
                yield anchor["key"], positive["positive_id"], positive["positive_score"], int(negative), int(reached)

    schema = pa.schema([*whole, ("negative_id", pa.int64()), ("negative_score", pa.int64())])
    found = _ask_all(buckets, shards, asking, hard, schema, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
