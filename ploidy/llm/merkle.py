"""A Merkle tree over a table: one root digest, and for every row the siblings that lead from it to the root.

Every row is a leaf of its group's tree, and the groups' roots are the leaves of a last tree. Two
neighbours become one node; a node without neighbour is hashed alone. Rows are numbered within their
group and dealt to aligned blocks. A block keeps each level of its part of the tree as one string of
hex digests: a parent is the hash of 128 characters of the level below, a sibling the 64 characters
beside a node. The blocks' own roots are the leaves of the next, far smaller round.

A changed, added, lost or moved row changes the root. With its stored proof, a single row can be
checked without the rest of the table, see :func:`folded_root`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ploidy.sources.tables import cut_lineage

# Levels of a tree within one block, which so has up to 256 leaves.
BLOCK_LEVELS = 8
DIGEST = 64


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(leaves: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row of ``leaves``, replacing columns of these names.

    ``leaf`` holds the rows' digests. Within a group rows ascend by ``key``, equal keys by digest;
    groups ascend by the UTF-8 bytes of their text. Null keys and the null group come first. ``proof``
    has a step for every level from the leaf up: the sibling, '' if there is none, and whether it comes
    before the node. Pass narrow rows: all columns travel with the leaf. No rows give no rows.
    """
    kept = leaves.drop("subroot", "root", "proof")
    # A text that is never null and keeps the order of the groups.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = kept.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*map(_quoted, kept.columns)).alias("row"))
    nodes, height = _numbered(rows, ["key", "node"])
    found = _climb(nodes, height, _join_groups)
    return found.select("row.*", "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by way of its proof; any other than the stored one betrays a change."""
    before = lambda s: F.when(s["before"], s["sibling"]).otherwise("")
    after = lambda s: F.when(s["before"], "").otherwise(s["sibling"])
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(before(s), node, after(s)), 256))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with their ``position`` in their tree by ``order`` and its ``levels``; the most levels of any tree.

    A tree may have more rows than any task can take: range partitions are sorted, and the row counts
    of the partitions before it tell where each one starts.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = cut_lineage(rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    parts = rows.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    one_tree = Window.partitionBy("tree")
    before, size = F.sum("n").over(one_tree.orderBy("part")) - F.col("n"), F.sum("n").over(one_tree)
    levels = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    starts = cut_lineage(parts.select("tree", "part", (before - F.col("first")).alias("shift"), levels.alias("levels")))
    placed = rows.join(starts, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift"))
    return placed.drop("part", "place", "shift", *(c for c in order if c != "node")), starts.agg(F.max("levels")).first()[0] or 0


def _parents(level: Column) -> Column:
    """The level above ``level``; both are strings of digests in binary form."""
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(2 * DIGEST))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(2 * DIGEST)), 256)), "").cast("binary")


def _steps(strings: Column, place: Column) -> Column:
    """The proof of the leaf at ``place`` of a block within that block."""

    def step(level: Column, number: Column) -> Column:
        own = F.call_function("shiftright", place, number)
        beside = own + 1 - 2 * (own % 2)
        return F.struct(F.substring(level, beside * DIGEST + 1, F.lit(DIGEST)).cast("string").alias("sibling"), (own % 2 == 1).alias("before"))

    return F.transform(F.slice(strings, F.lit(1), F.size(strings) - 1), step)


def _climb(nodes: DataFrame, height: int, at_top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``node``, ``proof``, ``subroot`` and ``root`` of all nodes, with their ``tree`` and ``position``.

    ``levels`` of a node's tree lie above it, at most ``height``. ``at_top`` gives the same for the
    nodes that are the only ones left of their trees.
    """
    member = F.struct("position", "node", "row")
    members = F.array_sort(F.collect_list(member), lambda a, b: (a["position"] - b["position"]).cast("int"))
    block = F.floor(F.col("position") / 2**BLOCK_LEVELS)
    blocks = nodes.groupBy("tree", block.alias("block"), "levels").agg(members.alias("members"))
    lowest = F.array_join(F.transform("members", lambda m: m["node"]), "").cast("binary")
    rises = F.slice(F.sequence(F.lit(0), F.least("levels", F.lit(BLOCK_LEVELS))), 2, BLOCK_LEVELS)
    strings = F.aggregate(rises, F.array(lowest), lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))))
    blocks = cut_lineage(blocks.withColumn("strings", strings))
    left = F.greatest(F.col("levels") - BLOCK_LEVELS, F.lit(0))
    tops = blocks.select("tree", F.col("block").alias("position"), F.element_at("strings", -1).cast("string").alias("node"), left.alias("levels"), F.lit(None).alias("row"))
    higher = _climb(tops, height - BLOCK_LEVELS, at_top) if height > BLOCK_LEVELS else at_top(tops)
    higher = higher.select("tree", F.col("position").alias("block"), F.col("proof").alias("above"), "subroot", "root")
    proven = F.transform("members", lambda m: F.struct(m.alias("m"), _steps(F.col("strings"), (m["position"] % 2**BLOCK_LEVELS).cast("int")).alias("steps")))
    found = blocks.join(higher, ["tree", "block"]).select("tree", "above", "subroot", "root", F.explode(proven).alias("p"))
    return found.select("tree", "p.m.*", F.concat("p.steps", "above").alias("proof"), "subroot", "root")


def _join_groups(tops: DataFrame) -> DataFrame:
    """The last tree, whose leaves are the roots of the groups."""
    rows = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", "position").alias("row"))
    nodes, height = _numbered(rows, ["key", "node"])
    found = _climb(nodes, height, _finish)
    return found.select("row.tree", "row.position", F.col("node").alias("subroot"), "proof", "root")


def _finish(tops: DataFrame) -> DataFrame:
    none = F.array().cast("array<struct<sibling: string, before: boolean>>")
    return tops.select("tree", "position", none.alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
