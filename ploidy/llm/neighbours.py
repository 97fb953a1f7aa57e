"""Nearest neighbours by inner product from one navigable small-world graph per shard.

Vectors are dealt by hash to shards of bounded size. A shard's index is a hierarchy of graphs: all
vectors form the lowest layer, and every layer above keeps about one in ``LINKS`` of them. A vector
has two kinds of links. One leads to vectors of near direction that aren't nearer to one another than
to it, so a search can get everywhere. The other leads to the vectors with the largest inner product,
which may be long ones of another direction. The links are kept as flat arrays, one row for each
vector, and a search follows them from the top layer down for many queries at once. The best of every
shard are merged at the end. Equal vectors share one place in the graph.

Every shard is read by one task, which keeps it and lets the queries stream by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ploidy.session import ship_package
from ploidy.sources.tables import cut_lineage

# Vectors in a shard.
SHARD_VECTORS = 8_192
# Links that a vector chooses by direction, and as many by inner product; links by direction lead both ways.
LINKS = 16
WIDTH = 3 * LINKS
# Near vectors that links are chosen from, and candidates kept by a search.
CHOICES, BEAM = 48, 128


def _nearest(x: np.ndarray, count: int) -> np.ndarray:
    """For every row of ``x`` the ``count`` others with the largest product, largest first."""
    out = np.empty((len(x), count), np.int32)
    for start in range(0, len(x), 512):
        near = x[start : start + 512] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable")
        out[start : start + 512] = np.take_along_axis(best, order, axis=1)
    return out


def direction_links(x: np.ndarray, links: int) -> np.ndarray:
    """Links between rows of near direction, ``2 * links`` for each row of the unit vectors ``x``, filled up with -1."""
    out = np.full((len(x), 2 * links), -1, np.int32)
    if len(x) < 2:
        return out
    near = _nearest(x, min(CHOICES, len(x) - 1))
    chosen = np.zeros(near.shape, bool)
    for start in range(0, len(x), 512):
        rows = near[start : start + 512]
        own = np.einsum("nd,ncd->nc", x[start : start + 512], x[rows])
        mutual = np.einsum("nad,nbd->nab", x[rows], x[rows])
        keep = chosen[start : start + 512]
        for c in range(rows.shape[1]):
            hidden = (keep & (mutual[:, c] > own[:, c, None])).any(axis=1)
            keep[:, c] = ~hidden & (keep.sum(axis=1) < links)
    a, c = np.nonzero(chosen)
    b = near[a, c]
    # Links lead both ways; the nearest stay where a vector has too many.
    both = np.unique(np.concatenate([a * len(x) + b, b.astype(np.int64) * len(x) + a]))
    a, b = both // len(x), both % len(x)
    order = np.lexsort((b, -np.einsum("nd,nd->n", x[a], x[b]), a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    out[a[rank < 2 * links], rank[rank < 2 * links]] = b[rank < 2 * links]
    return out


def layer_links(x: np.ndarray) -> np.ndarray:
    """Links of both kinds within one layer, ``WIDTH`` for each row of ``x``, filled up with -1."""
    lengths = np.sqrt(np.einsum("nd,nd->n", x, x))
    out = np.full((len(x), WIDTH), -1, np.int32)
    out[:, : 2 * LINKS] = direction_links(x / np.maximum(lengths, 1e-30)[:, None], LINKS)
    if len(x) > 1:
        largest = _nearest(x, min(LINKS, len(x) - 1))
        out[:, 2 * LINKS : 2 * LINKS + largest.shape[1]] = largest
    return out


def _prepared(vectors: np.ndarray) -> np.ndarray:
    """Single precision, scaled to the longest vector."""
    scaled = vectors / np.abs(vectors).max()
    return (scaled / np.sqrt(np.einsum("nd,nd->n", scaled, scaled).max())).astype(np.float32)


def build_graph(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Prepared vectors, and members and links of every layer from the lowest up. Links are row numbers."""
    x = _prepared(vectors)
    heights = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(x))) / np.log(LINKS)).astype(int)
    layers, members = [], np.arange(len(x))
    while len(members):
        links = layer_links(x[members])
        layers.append((members, np.where(links >= 0, members[links], -1).astype(np.int32)))
        members = np.flatnonzero(heights >= len(layers))
    return x, layers


def search_layer(x: np.ndarray, links: np.ndarray, queries: np.ndarray, found: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest rows that links lead to from ``found``, by query, nearest first (-1: none)."""
    q = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(x) + 1), bool)
    seen[q, found] = True
    seen[:, -1] = True
    near = np.where(found >= 0, np.einsum("qd,qfd->qf", queries, x[found]), -np.inf)
    opened = found < 0
    while True:
        open_near = np.where(opened, -np.inf, near)
        best = np.argpartition(-open_near, min(3, near.shape[1] - 1), axis=1)[:, :4]
        going = np.take_along_axis(open_near, best, axis=1) > -np.inf
        if not going.any():
            break
        nodes = np.where(going, np.take_along_axis(found, best, axis=1), -1)
        np.put_along_axis(opened, best, True, axis=1)
        new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(queries), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new = np.where(seen[q, new], -1, new)
        seen[q, new] = True
        near = np.concatenate([near, np.where(new >= 0, np.einsum("qd,qfd->qf", queries, x[new]), -np.inf)], axis=1)
        found, opened = np.concatenate([found, new], axis=1), np.concatenate([opened, new < 0], axis=1)
        if near.shape[1] > beam:
            top = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            near, found, opened = (np.take_along_axis(z, top, axis=1) for z in (near, found, opened))
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(np.where(near > -np.inf, found, -1), order, axis=1)


def search_graph(x: np.ndarray, layers: list[np.ndarray], entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Rows of ``x`` near each query. ``layers``: links by row, from the lowest layer up."""
    largest = np.abs(queries).max(axis=1, keepdims=True)
    queries = (queries / largest).astype(np.float32)
    found = np.full((len(queries), 1), entry)
    for level in range(len(layers) - 1, -1, -1):
        found = search_layer(x, layers[level], queries, found, beam if level == 0 else 4)
    return found


def usable(vector: Column) -> Column:
    """Neither null nor empty nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def build_index(df: DataFrame, key: str = "vec_id", vector: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row for each different vector of a shard: its keys, the vector and its links in every layer.

    ``links`` is one flat array, ``WIDTH`` numbers for each layer that the vector is in. Vectors of
    different dimensions are in different shards. Rows without key or usable vector take no part; of
    several vectors with one key, the smallest counts.
    """
    ship_package(df.sparkSession)
    rows = df.where(F.col(key).isNotNull() & usable(F.col(vector)))
    rows = rows.groupBy(F.col(key).cast("long").alias("key")).agg(F.min(F.col(vector).cast("array<double>")).alias("vector"))
    rows = cut_lineage(rows.withColumn("dimension", F.size("vector")))
    shards = max(1, -(-rows.count() // shard_vectors))

    def build(group: pa.Table) -> pa.Table:
        dimension, shard = group.column("dimension")[0].as_py(), group.column("shard")[0].as_py()
        keys = group.column("key").to_numpy()
        vectors = np.array(group.column("vector").combine_chunks().flatten()).reshape(-1, dimension)
        order = np.argsort(keys)
        keys, vectors = keys[order], vectors[order]
        _, first, place = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        by_place = np.argsort(place.ravel(), kind="stable")
        members = np.split(keys[by_place], np.cumsum(np.bincount(place.ravel()))[:-1])
        _, layers = build_graph(vectors[first], shard)
        links = [[] for _ in first]
        for rows_in, lines in layers:
            for row, line in zip(rows_in.tolist(), lines):
                links[row].append(line)
        return pa.table({
            "dimension": pa.array([dimension] * len(first), pa.int32()), "shard": pa.array([shard] * len(first), pa.int64()),
            "node": pa.array(range(len(first)), pa.int32()), "keys": pa.array(members, pa.list_(pa.int64())),
            "vector": pa.array(list(vectors[first]), pa.list_(pa.float64())), "links": pa.array([np.concatenate(x) for x in links], pa.list_(pa.int32())),
        })

    rows = rows.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    return rows.groupBy("dimension", "shard").applyInArrow(build, "dimension int, shard long, node int, keys array<long>, vector array<double>, links array<int>")


class _Shard:
    """The graph of one shard, read from its rows in the index."""

    def __init__(self, rows: list[pa.RecordBatch]):
        nodes = pa.Table.from_batches(rows)
        self.members = nodes.column("keys").to_pylist()
        self.vectors = nodes.column("vector").combine_chunks().flatten().to_numpy().reshape(len(self.members), -1)
        self.x = _prepared(self.vectors)
        links = nodes.column("links").combine_chunks()
        flat, heights = links.flatten().to_numpy().reshape(-1, WIDTH), np.diff(links.offsets.to_numpy()) // WIDTH
        first = np.cumsum(heights) - heights
        self.layers = [np.where((heights > level)[:, None], flat[np.minimum(first + level, len(flat) - 1)], -1) for level in range(heights.max())]
        self.entry = int(heights.argmax())

    def nearest(self, ids: np.ndarray, queries: np.ndarray, count: int, beam: int) -> list[tuple[int, int, float]]:
        """(query, key, score) of the ``count`` best found for each query, its own key left out."""
        out = []
        for own, q, near in zip(ids.tolist(), queries, search_graph(self.x, self.layers, self.entry, queries, beam)):
            near = near[near >= 0]
            # Of equal vectors, the smallest keys suffice: one may be the query's own.
            found = [(-s, k) for n, s in zip(near.tolist(), (self.vectors[near] @ q).tolist()) for k in self.members[n][: count + 1] if k != own]
            out += [(own, k, -s) for s, k in sorted(found)[:count]]
        return out


def search(index: DataFrame, queries: DataFrame, count: int, key: str = "vec_id", vector: str = "embedding", beam: int = BEAM) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count`` nearest found for every query.

    A query's own key is no candidate. ``score`` is the inner product in double precision; ties go to
    the smaller key. Every query visits all shards of its dimension.
    """
    ship_package(index.sparkSession)
    queries = queries.where(F.col(key).isNotNull() & usable(F.col(vector)))
    queries = queries.groupBy(F.col(key).cast("long").alias("query_id")).agg(F.min(F.col(vector).cast("array<double>")).alias("vector"))
    # One row for every shard, numbered without gaps.
    shards = index.select("dimension", "shard").distinct().withColumn("part", F.row_number().over(Window.orderBy("dimension", "shard")) - 1)
    shards = cut_lineage(shards)
    asked = queries.withColumn("dimension", F.size("vector")).join(F.broadcast(shards), "dimension").select("part", "query_id", "vector")
    nodes = index.join(F.broadcast(shards), ["dimension", "shard"]).select("part", "node", "keys", "vector", "links")
    both = nodes.unionByName(asked, allowMissingColumns=True)
    both = both.repartitionById(max(1, shards.count()), "part").sortWithinPartitions("part", F.col("node").asc_nulls_last())
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, shard = [], None
        for batch in batches:
            nodes = len(batch) - batch.column("node").null_count
            if nodes:
                rows.append(batch.slice(0, nodes))
            for start in range(nodes, len(batch), 512):
                shard = shard or _Shard(rows)
                part = batch.slice(start, 512)
                asked = part.column("vector").flatten().to_numpy().reshape(len(part), -1)
                found = shard.nearest(part.column("query_id").to_numpy(), asked, count, max(beam, 2 * count))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 3, schema.types)], schema=schema)

    found = both.mapInArrow(look_up, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
