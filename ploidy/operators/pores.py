"""How busy the channels of a flow cell are while a run lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ploidy.functions.exprs import elapsed_seconds, slice_seconds
from ploidy.operators.joins import broadcast_checked


def pore_occupancy(seq_reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    """Per run and time slice, the share of its channels' time in which a read was being sequenced.

    A read is cut at the borders of the slices. Reads of a channel that overlap count once, so reads
    that are listed again change nothing; copies are dropped before the shuffle. Reads without a
    positive duration cover no time. Runs without slices or reads have no rows, idle slices have zeros.
    """
    runs = sample_runs.select("sample_id", "run_start", "n_slices", slice_seconds("runtime_hours", "n_slices").alias("slice_s")).where("slice_s >= 1")
    runs = broadcast_checked(runs)
    lasts = F.when(~F.isnan("duration_s") & (F.col("duration_s") > 0), F.col("duration_s"))
    begun = seq_reads.groupBy("sample_id", "channel", "start_time").agg(F.max(lasts).alias("_lasts"))
    channels = seq_reads.groupBy("sample_id").agg(F.countDistinct("channel").alias("n_channels"))
    spans = begun.where("_lasts is not null").join(runs, "sample_id").withColumn("_from", elapsed_seconds("start_time", "run_start"))
    spans = spans.withColumn("_to", F.least(F.col("_from") + F.col("_lasts"), F.col("n_slices") * F.col("slice_s"))).withColumn("_from", F.greatest("_from", F.lit(0.0)))
    numbers = F.sequence(F.floor(F.col("_from") / F.col("slice_s")), F.ceil(F.col("_to") / F.col("slice_s")) - 1)
    pieces = spans.where("_from < _to").withColumn("_k", F.explode(numbers)).select(
        "sample_id", "channel", (F.col("_k") + 1).cast("int").alias("slice"),
        F.greatest("_from", F.col("_k") * F.col("slice_s")).alias("_from"), F.least("_to", (F.col("_k") + 1) * F.col("slice_s")).alias("_to"),
    )
    earlier = Window.partitionBy("sample_id", "slice", "channel").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("_to").over(earlier), F.col("_from"))
    busy = pieces.withColumn("_busy", F.greatest(F.col("_to") - F.greatest("_from", covered), F.lit(0.0))).groupBy("sample_id", "slice", "channel").agg(F.sum("_busy").alias("_busy"))
    busy = busy.where("_busy > 0").groupBy("sample_id", "slice").agg(F.count(F.lit(1)).alias("n_active"), F.sum("_busy").alias("busy_s"))
    grid = channels.join(runs, "sample_id").withColumn("slice", F.explode(F.sequence(F.lit(1), "n_slices")))
    rows = grid.join(busy, ["sample_id", "slice"], "left").fillna(0, ["n_active", "busy_s"])
    # Rounding must not push a channel that is always busy over the whole slice.
    whole = F.col("n_channels") * F.col("slice_s")
    rows = rows.withColumn("busy_s", F.least("busy_s", whole.cast("double")))
    return rows.select("sample_id", "slice", "n_channels", "n_active", "busy_s", (F.col("busy_s") / whole).alias("occupancy"))
