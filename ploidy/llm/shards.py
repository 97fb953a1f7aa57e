"""Contiguous shards of nearly equal size that keep equal texts together.

Texts are dealt by hash to a fixed number of bins, so equal texts share one, and the bins are the
atomic groups, in a fixed order. A binary search finds the smallest capacity at which filling the
shards greedily, one after the other, takes no more shards than asked for. The cuts are then made
within that capacity, each as near as possible to an equal share of what is left. No shard stays
empty while there are bins for all.

Everything runs in DataFrame functions. Whatever the number of rows, the search sees one number for
every bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ploidy.sources.tables import cut_lineage

# Atomic groups, and parts of each whose rows are numbered apart. Both bound what is broadcast.
BINS, PARTS = 8_192, 16
# Bytes that a row takes beside its text.
ROW_BYTES = 16


def _runs(sizes: Column, capacity: Column, cuts: Column) -> Column:
    """Fill runs up to ``capacity`` greedily: ``cuts`` (an empty array), where each further run begins, and the last load."""
    return F.aggregate(
        sizes,
        F.struct(cuts.alias("cuts"), F.lit(0).cast("long").alias("load"), F.lit(0).alias("seen")),
        lambda at, size: F.struct(
            F.when(at["load"] + size <= capacity, at["cuts"]).otherwise(F.array_append(at["cuts"], at["seen"])).alias("cuts"),
            F.when(at["load"] + size <= capacity, at["load"] + size).otherwise(size).alias("load"),
            (at["seen"] + 1).alias("seen"),
        ),
        lambda at: at["cuts"],
    )


def smallest_capacity(sizes: Column, total: Column, shards: int) -> Column:
    """Smallest capacity with which ``sizes``, in order, fit into ``shards`` runs."""
    none = F.expr("cast(array() as array<int>)")

    def halve(at: Column, _: Column) -> Column:
        middle = at["low"] + F.shiftright(at["high"] - at["low"], 1)
        fits = F.size(_runs(sizes, middle, none)) < shards
        return F.when(at["low"] >= at["high"], at).otherwise(
            F.struct(F.when(fits, at["low"]).otherwise(middle + 1).alias("low"), F.when(fits, middle).otherwise(at["high"]).alias("high"))
        )

    bounds = F.struct(F.array_max(sizes).alias("low"), total.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda at: at["high"])


def assign(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 within the shard) of every row.

    ``size`` is the text's length in UTF-8 plus 16 bytes; null texts count as empty. A bin that is
    larger than an equal share of what the larger ones leave, such as one with very many copies of a
    text, comes first in the order and gets a shard of its own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        F.col(key),
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(content), F.lit(BINS)).alias("_bin"),
        F.pmod(F.hash(F.col(key)), F.lit(PARTS)).alias("_part"),
    )
    rows = cut_lineage(rows)
    cells = cut_lineage(rows.groupBy("_bin", "_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_bytes")))
    bins = _cut(cells.groupBy("_bin").agg(F.sum("_bytes").alias("size")), shards)
    before = Window.partitionBy("shard").orderBy("_place", "_part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.join(bins, "_bin").select("_bin", "_part", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bin", "_part").orderBy(key, "text_crc32", "size"))
    # At most BINS * PARTS rows of a few numbers.
    placed = rows.withColumn("_row", within).join(F.broadcast(cells), ["_bin", "_part"])
    return placed.select(key, "size", "text_crc32", "shard", (F.col("_before") + F.col("_row") - 1).alias("slot"))


def _cut(bins: DataFrame, shards: int) -> DataFrame:
    """``_bin``, its ``_place`` in the order and its ``shard``, for at most BINS rows of ``_bin`` and ``size``."""
    by_size = Window.orderBy(F.desc("size"), "_bin")
    rest = F.sum("size").over(Window.partitionBy()) - F.sum("size").over(by_size.rowsBetween(Window.unboundedPreceding, 0)) + F.col("size")
    ordered = bins.withColumn("_large", F.col("size") * (shards + 1 - F.row_number().over(by_size)) > rest)
    ordered = ordered.withColumn("_first", F.when(F.col("_large"), -F.col("size")).otherwise(0))
    upto = F.sum("size").over(Window.orderBy("_first", "_bin").rowsBetween(Window.unboundedPreceding, 0))
    table = ordered.withColumn("upto", upto).agg(F.array_sort(F.collect_list(F.struct("upto", "size", "_bin"))).alias("bins"), F.sum("size").alias("total"))
    table = table.withColumn("sizes", F.col("bins.size")).withColumn("upto", F.col("bins.upto"))
    table = table.withColumn("capacity", smallest_capacity(F.col("sizes"), F.col("total"), shards))
    # Filling from the right tells the first place from which the rest still fits into so many shards.
    from_right = _runs(F.reverse("sizes"), F.col("capacity"), F.expr("cast(array() as array<int>)"))
    table = table.withColumn("from_right", from_right).withColumn("middles", F.transform("bins", lambda b: b["upto"] - b["size"] / 2))

    def cut(cuts: Column, left: Column) -> Column:
        start = F.coalesce(F.try_element_at(cuts, F.lit(-1)), F.lit(0))
        done = F.when(start > 0, F.try_element_at("upto", start)).otherwise(0)
        even = F.size(F.filter("middles", lambda m: m <= done + (F.col("total") - done) / (left + 1)))
        most = F.size(F.filter("upto", lambda u: u <= done + F.col("capacity")))
        least = F.size("sizes") - F.coalesce(F.try_element_at("from_right", left), F.size("sizes"))
        return F.array_append(cuts, F.least(most, F.greatest(least, F.least(even, F.size("sizes") - left), start + 1)))

    cuts = F.aggregate(F.sequence(F.lit(shards - 1), F.lit(1), F.lit(-1)), F.expr("cast(array() as array<int>)"), cut) if shards > 1 else F.expr("cast(array() as array<int>)")
    table = table.withColumn("cuts", cuts).select("cuts", F.posexplode("bins").alias("_place", "b"))
    return table.select("b._bin", "_place", F.size(F.filter("cuts", lambda c: c <= F.col("_place"))).alias("shard"))
