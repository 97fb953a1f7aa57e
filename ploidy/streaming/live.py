"""Structured Streaming jobs that keep run results current while data arrives.

Pattern shared by every job here:

1. A file stream with a fixed schema over the growing folder. The file source records
   processed files in the checkpoint, so a restart resumes where it stopped.
2. Stateless per-row work (filters, joins with the small run and bin tables).
3. ``foreachBatch`` writes the batch's partial aggregate to ``<sink>/batch_id=<n>`` with
   overwrite, so a batch replayed after a failure replaces its own output instead of
   adding to it (exactly-once without a transactional table format).
4. Every sixteenth batch merges the partials of the sixteen before it into one table, every
   256th those of 256, and so on. An answer reads a few tables, however long a job has run.
5. The current answer is a batch aggregation over the sink that finishes what the
   partials started (distinct ids, sums). Late information such as a pair line that
   arrives after its record is therefore applied when the answer is read, and the final
   answer equals the batch job over the same rows.

No stream keeps unbounded per-key state. The read listing remembers ids for a fixed span; whatever is
repeated later, and repeated calls, go when the partials are combined, an ordinary shuffle aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ploidy.operators import alignments as al
from ploidy.operators import bins as bn
from ploidy.operators import focal as fc
from ploidy.operators import methylation as me
from ploidy.operators import reads as rd
from ploidy.operators.joins import anti_join, memo_scalar
from ploidy.sources.tables import STREAM_SCHEMAS, cut_lineage, table_path

LIVE_TRIGGER = "30 seconds"
MERGE_EVERY = 16
# For how long a stream remembers which reads have been listed.
LISTED_AGAIN = "2 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a table: its own folder when it is one, else the file inside ``base``."""
    path = table_path(base, name)
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


@dataclass
class LiveSink:
    """Where a live job keeps its partials and its checkpoint."""

    path: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, name: str) -> "LiveSink":
        return cls(f"{root}/{name}/data", f"{root}/{name}/checkpoint")


def _write_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def partial_folders(spark: SparkSession, path: str, first: int = 0) -> list[str]:
    """Completely written folders that together hold every batch from ``first`` on once, merged ones preferred."""
    sc = spark.sparkContext
    new_path = sc._jvm.org.apache.hadoop.fs.Path
    files = new_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
    if not files.exists(new_path(path)):
        return []
    found = []
    for status in files.listStatus(new_path(path)):
        name = status.getPath().getName()
        start, _, end = name.partition("=")[2].partition("-")
        if start.isdigit():
            found.append((int(start), -int(end or start), name))
    out = []
    for start, end, name in sorted(found):
        if start >= first and files.exists(new_path(f"{path}/{name}/_SUCCESS")):
            out.append(f"{path}/{name}")
            first = 1 - end
    return out


def merge_partials(spark: SparkSession, path: str, batch_id: int, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], every: int) -> None:
    """After each ``every``-th batch, write what the latest batches hold as one table, sorted by sample.

    Their own folders stay and are no longer read. A merged table that is there already, as when a
    batch is replayed, holds the same rows.
    """
    size = 1
    while (batch_id + 1) % (size * every) == 0:
        size *= every
    first = batch_id + 1 - size
    merged = f"{path}/merged={first}-{batch_id}"
    parts = partial_folders(spark, path, first)
    if size > 1 and merged not in parts:
        merge(spark.read.schema(schema).parquet(*parts)).sortWithinPartitions("sample_id").write.mode("overwrite").parquet(merged)


def run_stream(
    source: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    sink: LiveSink,
    live: bool = False,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    every: str = LIVE_TRIGGER,
    merge_every: int = MERGE_EVERY,
    stateful: bool = False,
    keyed: bool = False,
):
    """Start a stream that writes ``partial(batch)`` per micro-batch; waits for it unless ``live``.

    ``live`` looks for new data at the interval ``every`` and returns the running query;
    otherwise the stream processes everything available now and stops. ``merge`` makes one
    partial out of the rows of several. The batches of a ``stateful`` source are written down first, as
    they are read more than once. A ``keyed`` source has state of a kind that needs the RocksDB store;
    other streams of the session keep theirs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch) if stateful else batch
        made = partial(batch)
        _write_batch(sink.path, made, batch_id)
        if merge is not None:
            merge_partials(source.sparkSession, sink.path, batch_id, made.schema, merge, merge_every)
        if after_batch is not None:
            after_batch(batch, batch_id)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", sink.checkpoint)
    writer = writer.trigger(processingTime=every) if live else writer.trigger(availableNow=True)
    spark = source.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB if keyed else before)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if not live:
        query.awaitTermination()
    return query


def read_partials(spark: SparkSession, sink: LiveSink, schema: T.StructType) -> DataFrame:
    """All batch partials written so far (empty with the right schema before the first batch)."""
    folders = partial_folders(spark, sink.path)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# --- read listing: slice counts -------------------------------------------------------

SLICE_PARTIAL = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("slice", T.IntegerType()),
        T.StructField("read_id", T.StringType()),
        T.StructField("read_length", T.LongType()),
        T.StructField("is_pass", T.BooleanType()),
    ]
)


def slice_partial(sample_runs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def partial(batch: DataFrame) -> DataFrame:
        reads = batch.select("read_id", "sample_id", "start_time", "read_length", "mean_qscore")
        sliced = rd.with_slices(reads, sample_runs)
        return sliced.select(
            "sample_id", "slice", "read_id", "read_length", rd.passing().alias("is_pass")
        ).dropDuplicates(["read_id"])

    return partial


def slice_counts_from(partials: DataFrame) -> DataFrame:
    return rd.slice_counts(partials.dropDuplicates(["read_id"]))


def write_read_lists(spark: SparkSession, sample_runs: DataFrame, sink: LiveSink, root: str) -> Callable[[DataFrame, int], None]:
    """Per batch, the basecaller's read lists and the reads that come too late for any slice.

    ``root/passing_ids`` has the passing reads by sample and slice, ``root/late_reads`` the listing rows
    from the last snapshot of their run on. The first are taken from what the batch has left in ``sink``:
    a batch itself is planned without adaptive execution, which ignores that a list is to be in few files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        sliced = spark.read.schema(SLICE_PARTIAL).parquet(f"{sink.path}/batch_id={batch_id}")
        passing = sliced.where("is_pass").select("sample_id", "slice", "read_id")
        passing.hint("rebalance", "sample_id", "slice").write.mode("overwrite").partitionBy("sample_id", "slice").parquet(f"{root}/passing_ids/batch_id={batch_id}")
        _write_batch(f"{root}/late_reads", rd.after_last_snapshot(batch, sample_runs), batch_id)

    return write


def late_reads(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of reads that no slice will process, as far as they have come in."""
    return spark.read.schema(STREAM_SCHEMAS["seq_reads"]).parquet(f"{root}/late_reads")


def live_slice_counts(
    spark: SparkSession, base: str, sample_runs: DataFrame, sink: LiveSink, live: bool = False, lists: str | None = None, max_files_per_trigger: int | None = None
):
    """Stream of the read listing. A read that is listed again within ``LISTED_AGAIN`` is passed on once.

    The time that counts is that of arrival, so nothing is ever too late, and what is known of a read is
    forgotten after that span. ``lists`` is the folder for :func:`write_read_lists`.
    """
    source = stream_table(spark, base, "seq_reads", max_files_per_trigger).withColumn("_arrived", F.current_timestamp())
    source = source.withWatermark("_arrived", LISTED_AGAIN).dropDuplicatesWithinWatermark(["sample_id", "read_id"]).drop("_arrived")
    after = write_read_lists(spark, sample_runs, sink, lists) if lists else None
    return run_stream(source, slice_partial(sample_runs), sink, live=live, after_batch=after, merge=lambda p: p.dropDuplicates(["read_id"]), stateful=True)


# --- duplex pair lines: exclusion list --------------------------------------------------

DUPLEX_PARTIAL = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("read_id", T.StringType()),
        T.StructField("first_slice", T.IntegerType()),
        T.StructField("n_lines", T.LongType()),
    ]
)


def duplex_partial(batch: DataFrame) -> DataFrame:
    return al.excluded_pair_ids(batch)


def exclusion_list_from(partials: DataFrame) -> DataFrame:
    return partials.groupBy("sample_id", "read_id").agg(
        F.min("first_slice").alias("first_slice"), F.sum("n_lines").cast("bigint").alias("n_lines")
    )


def stream_duplex_list(spark: SparkSession, base: str, sink: LiveSink, live: bool = False):
    return run_stream(stream_table(spark, base, "duplex_pairs"), duplex_partial, sink, live=live, merge=exclusion_list_from)


# --- alignment records: bin counts -----------------------------------------------------

BIN_PARTIAL = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("qname", T.StringType()),
        T.StructField("bin_id", T.LongType()),
        T.StructField("rname", T.StringType()),
        T.StructField("pos0", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def bin_partial(genome_bins: Callable[[], DataFrame], bin_set: str) -> Callable[[DataFrame], DataFrame]:
    """Per batch: used records (before duplex exclusion) counted per (sample, read, bin),
    plus one marker row per sample seen (null read and bin) so empty samples still appear.

    Bins are read afresh for every batch. Records in none of them keep their position and
    are looked up again whenever the counts are read, as their bin may be added later."""

    def partial(batch: DataFrame) -> DataFrame:
        used = al.filter_alignments(batch).select("sample_id", "qname", "rname", (F.col("pos") - 1).alias("pos0"))
        binned = bn.assign_bins(used, genome_bins(), bin_set, how="left")
        waiting = F.col("bin_id").isNull()
        counts = binned.groupBy(
            "sample_id", "qname", "bin_id", F.when(waiting, F.col("rname")).alias("rname"), F.when(waiting, F.col("pos0")).alias("pos0")
        ).agg(F.count(F.lit(1)).alias("n"))
        empty = [F.lit(None).cast(t).alias(c) for c, t in (("qname", "string"), ("bin_id", "bigint"), ("rname", "string"), ("pos0", "bigint"))]
        markers = batch.select("sample_id").distinct().select("sample_id", *empty, F.lit(0).cast("bigint").alias("n"))
        return counts.unionByName(markers)

    return partial


def summed(partials: DataFrame) -> DataFrame:
    """Rows that differ only in their count ``n`` as one."""
    return partials.groupBy(*(c for c in partials.columns if c != "n")).agg(F.sum("n").alias("n"))


def bin_counts_from(partials: DataFrame, exclusions: DataFrame, genome_bins: DataFrame, bin_set: str) -> DataFrame:
    """Current per (sample, bin) counts: partials minus duplex complements known now, zero-filled."""
    excl = exclusions.select("sample_id", F.col("read_id").alias("qname"))
    waiting = partials.where(F.col("bin_id").isNull() & F.col("rname").isNotNull()).drop("bin_id")
    late = bn.assign_bins(waiting, genome_bins, bin_set, how="inner").select("sample_id", "qname", "bin_id", "n")
    found = partials.where(F.col("bin_id").isNotNull()).select("sample_id", "qname", "bin_id", "n").unionByName(late)
    counted = anti_join(found, excl, ["sample_id", "qname"])
    counts = counted.groupBy("sample_id", "bin_id").agg(F.sum("n").cast("bigint").alias("bincount"))
    samples = partials.select("sample_id").distinct()
    totals = counts.groupBy("sample_id").agg(F.sum("bincount").alias("total_reads"))
    samples = samples.join(totals, "sample_id", "left").select("sample_id", F.coalesce("total_reads", F.lit(0)).alias("total_reads"))
    bins = bn.bins_of_set(genome_bins, bin_set).select("bin_id", "bin_no", "chrom", "start", "end")
    n_bins = memo_scalar(bins, "count", lambda d: d.count())
    grid = al.sample_bin_grid(samples, bins)
    full = grid.join(counts, ["sample_id", "bin_id"], "left").withColumn("bincount", F.coalesce("bincount", F.lit(0)).cast("bigint"))
    return full.select(
        "sample_id",
        "bin_id",
        "chrom",
        "start",
        "end",
        "bincount",
        F.when(F.col("total_reads") > 0, F.col("bincount") / (F.col("total_reads") / F.lit(float(n_bins)))).alias("ratio"),
    )


def live_bin_counts(
    spark: SparkSession,
    base: str,
    genome_bins: Callable[[], DataFrame],
    sink: LiveSink,
    bin_set: str = "5k",
    live: bool = False,
    after_batch: Callable[[DataFrame, int], None] | None = None,
):
    source = stream_table(spark, base, "alignments")
    return run_stream(source, bin_partial(genome_bins, bin_set), sink, live=live, after_batch=after_batch, merge=summed)


def last_slice_reached(batch: DataFrame, sample_runs: DataFrame) -> list[str]:
    """Samples whose batch carries records of the run's last slice (a tiny list of run ids)."""
    done = batch.select("sample_id", "time_slice").distinct().join(
        F.broadcast(sample_runs.select("sample_id", "n_slices")), "sample_id"
    ).where(F.col("time_slice") >= F.col("n_slices"))
    return [r["sample_id"] for r in done.select("sample_id").distinct().collect()]


def write_report(report: DataFrame, samples: list[str], path: str) -> None:
    """Replace the written report of ``samples``. A sample without rows gets one of nulls, so that
    rows from an earlier report never stay behind."""
    spark = report.sparkSession
    finished = spark.createDataFrame([(s,) for s in samples], "sample_id string")
    rows = F.broadcast(finished).join(report.withColumn("_reported", F.lit(True)), "sample_id", "left")
    rows.write.mode("overwrite").partitionBy("sample_id").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The written report of all finished samples."""
    written = spark.read.schema(T.StructType([*schema.fields, T.StructField("_reported", T.BooleanType())])).parquet(path)
    return written.where("_reported").select(*schema.names)


# --- modification calls: site frequency -----------------------------------------------

CALL_PARTIAL = T.StructType(
    [T.StructField(c, STREAM_SCHEMAS["mod_calls"][c].dataType) for c in me.READ_SITE]
    + [
        T.StructField("mod_code", T.StringType()),
        T.StructField("call_prob", T.DoubleType()),
        T.StructField("is_primary", T.BooleanType()),
    ]
)


def call_partial(batch: DataFrame) -> DataFrame:
    """Distinct calls of the batch; folding waits until all calls of a read-site are in."""
    return me.distinct_calls(batch)


def site_frequency_from(partials: DataFrame) -> DataFrame:
    return me.site_frequency(me.collapse_mods(partials, partition_by_site=True))


SKETCHES = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("ref_build", T.StringType()),
        T.StructField("n_calls", T.LongType()),
        T.StructField("sites", T.BinaryType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def site_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Calls and approximate sites per sample and build after each batch. Reads a few kilobytes a batch, no calls."""
    return me.coverage_by_step(spark.read.schema(SKETCHES).parquet(f"{root}/coverage"), "batch_id")


def stream_site_frequency(spark: SparkSession, base: str, sink: LiveSink, live: bool = False, coverage: str | None = None, max_files_per_trigger: int | None = None):
    """Stream of modification calls. With ``coverage``, a folder, sketches for :func:`site_coverage` are kept there."""
    write = (lambda batch, batch_id: _write_batch(f"{coverage}/coverage", me.site_sketches(batch), batch_id)) if coverage else None
    source = stream_table(spark, base, "mod_calls", max_files_per_trigger)
    return run_stream(source, call_partial, sink, live=live, after_batch=write, merge=me.distinct_calls)
