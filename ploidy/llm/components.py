"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ploidy.sources.tables import cut_lineage


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def _hook(nodes: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of every node ``u`` to the smallest node around ``u``."""
    least = nodes.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = nodes.join(least, "u")
    moved = joined.where(F.col("v") > F.col("u")) if larger_only else joined
    moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved if larger_only else moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    Alternates two steps until nothing changes: all larger neighbours of a node are linked to the
    smallest node around it, then all its smaller ones. The number of rounds grows with the
    logarithm of the longest path, and no step gathers a component in one place: minima are
    aggregated before the shuffle, and adaptive execution splits the join of a node with many links.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    links = cut_lineage(links)
    before = _digest(links)
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = _hook(both, larger_only=True).where("a != b").distinct()
        small = _hook(large.select(F.col("a").alias("u"), F.col("b").alias("v")), larger_only=False)
        links = cut_lineage(small.where("a != b").distinct())
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
