"""Join building blocks: size-checked broadcast and tiled interval joins.

Interval lookups (a position inside ``[start, end)``) are not equi-joins, and Catalyst
would plan them as a nested loop. Both sides are therefore cut into fixed-width tiles of
the coordinate axis: the interval side is exploded to every tile it touches (a handful
of rows per interval when the tile is close to the typical interval width) and the
point side gets the single tile of its position. The join is then an equi-join on
``(chrom, tile)`` with the exact range test as a residual condition; the small
interval side is broadcast when its row count is below a checked bound, and joined by
shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ploidy.sources.tables import cut_lineage

# Row bound under which a dimension table is broadcast; above it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000

_MEMO: dict[tuple, Any] = {}


def _input_key(df: DataFrame) -> tuple:
    """Identity of the files a plan reads, in any store: names, sizes and times of the last change."""
    sc = df.sparkSession.sparkContext
    out = []
    for f in sorted(df.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(f))
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        out.append((f, status.getLen(), status.getModificationTime()))
    return tuple(out)


def memo_scalar(df: DataFrame, tag: str, compute: Callable[[DataFrame], Any]) -> Any:
    """Compute a small driver-side value of ``df`` once per plan and input files.

    Plans over the fixed dimension tables are rebuilt by every job; their row counts,
    tile widths and percentiles are remembered per session, keyed by the plan's
    semantic hash and the identity of the files it reads, so a changed input is
    measured again.
    """
    key = (df.sparkSession.sparkContext.applicationId, tag, df.semanticHash(), _input_key(df))
    if key not in _MEMO:
        _MEMO[key] = compute(df)
    return _MEMO[key]


def bounded_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` capped at ``limit + 1``: a large input is not scanned to the end."""
    return memo_scalar(df, f"count<={limit}", lambda d: d.limit(limit + 1).count())


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, grows: bool = False) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``; else leave it to a shuffle join.

    The count of a fixed table is remembered. Data that grows is counted each time, as asking for the
    state of all its files would take longer than the count.
    """
    count = df.limit(max_rows + 1).count() if grows else bounded_count(df, max_rows)
    return F.broadcast(df) if count <= max_rows else df


# A filter block has 2**15 bits, of which every key sets four. There are 16 bits for every key, up to the
# most blocks, 128 MB. These clear nine of ten other rows for a hundred million keys.
FILTER_BITS, BITS_PER_KEY, MAX_FILTER_BLOCKS = 1 << 15, 16, 1 << 14


def _filter_block(keys: list[str], blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int")


def _filter_positions(keys: list[str]) -> list[Column]:
    mixed = F.xxhash64(*keys, F.lit("position"))
    return [F.shiftrightunsigned(mixed, 15 * i).bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int") for i in range(4)]


def bloom_blocks(ids: DataFrame, keys: list[str], blocks: int) -> DataFrame:
    """A Bloom filter of the keys in ``ids``: one row (``_block``, ``_words``) for each of at most ``blocks`` blocks.

    ``_words`` holds a block's bits as 1,024 numbers of 32 bits.
    """
    bits = ids.select(_filter_block(keys, blocks).alias("_block"), F.explode(F.array(*_filter_positions(keys))).alias("_bit"))
    maps = bits.groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    words = F.transform(F.sequence(F.lit(1), F.lit(FILTER_BITS // 8), F.lit(4)), lambda at: F.conv(F.hex(F.substring("_map", at, F.lit(4))), 16, 10).cast("long"))
    return maps.select("_block", words.alias("_words"))


def _has_bit(position: Column) -> Column:
    """Whether the bit is set. The bitmap's bytes lie in a word from the highest down, their bits from the lowest up."""
    shift = 24 - 8 * F.floor(position % 32 / 8) + position % 8
    return F.getbit(F.get("_words", F.floor(position / 32).cast("int")), shift.cast("int")) == 1


def anti_join(rows: DataFrame, ids: DataFrame, keys: list[str], max_rows: int | None = None) -> DataFrame:
    """``rows`` whose ``keys`` aren't in ``ids``, which grows with the data.

    Up to ``max_rows`` ids are broadcast. Beyond that a Bloom filter of them is, and only rows that it
    can't clear are shuffled to meet the ids. The rows are then read once for each of the two kinds.
    """
    ids = ids.select(*keys)
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if ids.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(ids), keys, "left_anti").select(*rows.columns)
    blocks = min(MAX_FILTER_BLOCKS, ids.count() * BITS_PER_KEY // FILTER_BITS + 1)
    bloom = cut_lineage(bloom_blocks(ids, keys, blocks))
    looked_up = rows.withColumn("_block", _filter_block(keys, blocks)).join(F.broadcast(bloom), "_block", "left")
    # A row without a block has no bits, so the condition is null: no id can be equal.
    hit = F.coalesce(reduce(and_, map(_has_bit, _filter_positions(keys))), F.lit(False))
    cleared = looked_up.where(~hit).select(*rows.columns)
    return cleared.unionByName(looked_up.where(hit).select(*rows.columns).join(ids, keys, "left_anti").select(*rows.columns))


def pick_tile(intervals: DataFrame, start: str, end: str) -> int:
    """Tile width: the power of two nearest the median interval width (at least 1 kb)."""
    row = memo_scalar(
        intervals,
        f"tile:{start}:{end}",
        lambda d: d.agg(F.percentile_approx(F.col(end) - F.col(start), 0.5, 1000).alias("w")).first(),
    )
    w = int(row["w"] or 1)
    tile = 1024
    while tile * 2 <= w:
        tile *= 2
    return tile


def tile_intervals(intervals: DataFrame, start: str, end_incl: Column, tile: int) -> DataFrame:
    """One row per (interval, tile it touches); ``end_incl`` is the last covered position."""
    first = F.floor(F.col(start) / tile)
    last = F.floor(end_incl / tile)
    return intervals.withColumn("_tile", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    point_keys: list[str],
    interval_keys: list[str],
    pos: str,
    start: str,
    end: str,
    how: str = "inner",
    end_inclusive: bool = False,
    tile: int | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join each point to the intervals of equal keys that contain its position.

    ``intervals`` columns other than the keys must not clash with ``points`` columns.
    ``how`` is ``inner``, ``left`` (points without an interval keep null interval columns) or
    ``left_semi`` (points in any interval, once and without interval columns).
    """
    if tile is None:
        tile = pick_tile(intervals, start, end)
    end_incl = F.col(end) if end_inclusive else F.col(end) - 1
    tiled = tile_intervals(intervals, start, end_incl, tile)
    renamed = tiled
    for pk, ik in zip(point_keys, interval_keys):
        renamed = renamed.withColumnRenamed(ik, f"_k_{pk}")
    renamed = broadcast_checked(renamed, max_broadcast_rows)
    p = points.withColumn("_ptile", F.floor(F.col(pos) / tile).cast("bigint"))
    cond = [p[pk] == renamed[f"_k_{pk}"] for pk in point_keys]
    cond.append(p["_ptile"] == renamed["_tile"])
    cond.append(renamed[start] <= p[pos])
    cond.append(p[pos] <= renamed[end] if end_inclusive else p[pos] < renamed[end])
    joined = p.join(renamed, on=cond, how=how)
    return joined.drop("_ptile", "_tile", *[f"_k_{pk}" for pk in point_keys])


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Exact median per group (mean of the two middle values when the count is even).

    Values are first counted per distinct value, so a group with many rows but few
    distinct values (quality scores, bin counts) never has to sit in one task's memory;
    the middle order statistics are then found by a running count over distinct values.
    """
    v = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    v = (
        v.withColumn("_hi", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    )
    # 1-based ranks of the two middle values
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    v = v.withColumn("_m1", (F.col("_lo") <= r1) & (r1 <= F.col("_hi"))).withColumn(
        "_m2", (F.col("_lo") <= r2) & (r2 <= F.col("_hi"))
    )
    return v.groupBy(*keys).agg(
        (
            (F.max(F.when(F.col("_m1"), F.col(value))) + F.max(F.when(F.col("_m2"), F.col(value)))) / 2.0
        ).alias(alias)
    )
