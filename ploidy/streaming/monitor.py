"""Watching runs while they last: counted records, bin depth and focal gains after every time slice.

Alignment records and duplex pair lines come in through one stream:

* the state store that the stream's checkpoint keeps holds the bins of every read's records, so that a
  pair line can take back what was counted before it came, and records that come after it are never
  counted. The reads of a run are dealt to ``READ_GROUPS`` groups, which are looked up as one each;
* what a batch changes in the counts by run, time slice and bin is written per batch, and merged now and
  then, as in the other live jobs.

A batch therefore does work for its new rows and for the bins of the runs they belong to, however long
the runs have lasted. What is written for a run is replaced as a whole, so gains that have vanished
don't stay behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ploidy.functions.exprs import second_field
from ploidy.operators import alignments as al
from ploidy.operators import focal as fc
from ploidy.operators.joins import interval_join
from ploidy.session import ship_package
from ploidy.sources.tables import Tables, cut_lineage
from ploidy.streaming import live as lv

DEPTH_BINS, GAIN_BINS = "5k", "50k"
# With a new pair line, all reads of its group are looked at.
READ_GROUPS = 256

STATE = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("time_slice", T.IntegerType()),
        T.StructField("total_reads", T.LongType()),
        T.StructField("median_bincount", T.LongType()),
        T.StructField("n_gains", T.LongType()),
    ]
)


CHANGES = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("time_slice", T.IntegerType()),
        T.StructField("bin_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)
COUNTED = pa.schema([("qname", pa.string()), ("time_slice", pa.int32()), ("bin_id", pa.int64())])


def run_events(spark: SparkSession, base: str, genome_bins: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records and pair lines as one stream of (sample_id, qname, time_slice, bin_id, is_pair).

    A record that passes the filter has a row for its bin of either set; any other has one with
    ``UNBINNED_KEY``, which still says that the time slice exists. Pair lines name the complement.
    """
    records = lv.stream_table(spark, base, "alignments", max_files_per_trigger)
    place = F.when(al.passes_filter(), F.col("pos") - 1)
    records = records.select("sample_id", "qname", "time_slice", "rname", place.alias("pos0"))
    bins = genome_bins.where(F.col("bin_set").isin(DEPTH_BINS, GAIN_BINS)).select("bin_id", F.col("chrom").alias("_chrom"), F.col("start").alias("_start"), F.col("end").alias("_end"))
    binned = interval_join(records, bins, ["rname"], ["_chrom"], "pos0", "_start", "_end", how="left")
    no_bin = F.lit(al.UNBINNED_KEY)
    binned = binned.select("sample_id", "qname", "time_slice", F.coalesce("bin_id", no_bin).alias("bin_id"), F.lit(False).alias("is_pair"))
    pairs = lv.stream_table(spark, base, "duplex_pairs", max_files_per_trigger).select(
        "sample_id", second_field("pair_line").alias("qname"), "time_slice", no_bin.alias("bin_id"), F.lit(True).alias("is_pair")
    )
    return binned.unionByName(pairs.where(F.col("qname").isNotNull()))


def _packed(records: pd.DataFrame) -> tuple[bytes]:
    return (pa.RecordBatch.from_pandas(records[COUNTED.names], COUNTED, preserve_index=False).serialize().to_pybytes(),)


def _unpacked(rows: Iterator[tuple]) -> pd.DataFrame:
    batches = [pa.ipc.read_record_batch(pa.py_buffer(packed), COUNTED) for (packed,) in rows]
    return pa.Table.from_batches(batches, COUNTED).to_pandas()


class ReadBins(StatefulProcessor):
    """Changes of the counts (time_slice, bin_id, n) that the new rows of one group of reads make."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counted = handle.getListState("counted", "records binary")
        self.complements = handle.getListState("complements", "qnames array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        known = {q for (qnames,) in self.complements.get() for q in qnames}
        paired = set(new["qname"][new["is_pair"]]) - known
        records = new[~new["is_pair"]].assign(n=1)
        # Records of complements lie in no bin from the start.
        records["bin_id"] = records["bin_id"].mask(records["qname"].isin(known | paired), al.UNBINNED_KEY)
        counted, changes = records[records["bin_id"] != al.UNBINNED_KEY], records
        if paired:
            self.complements.appendValue((sorted(paired),))
            held = _unpacked(self.counted.get())
            gone = held["qname"].isin(paired)
            changes = pd.concat([records, held[gone].assign(n=-1)])
            self.counted.put([_packed(pd.concat([held[~gone], counted]))])
        elif len(counted):
            self.counted.appendValue(_packed(counted))
        out = changes.groupby(["time_slice", "bin_id"], as_index=False, dropna=False)["n"].sum()
        out.insert(0, "sample_id", key[0])
        yield out

    def close(self) -> None:
        pass


def count_changes(events: DataFrame) -> DataFrame:
    """Stream of what new rows change in the counts (sample_id, time_slice, bin_id, n)."""
    group = F.pmod(F.xxhash64("qname"), F.lit(READ_GROUPS)).alias("_group")
    return events.select("*", group).groupBy("sample_id", "_group").transformWithStateInPandas(ReadBins(), CHANGES, "Append", "None")


def states_from(counts: DataFrame, tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Total records and median bin count after each slice of a run, and the focal report after each.

    Both have a struct of sample and slice as ``sample_id``.
    """
    slices = counts.select("sample_id", "time_slice").distinct()
    bins = tables.genome_bins

    def grid(bin_set: str) -> DataFrame:
        own = counts.join(F.broadcast(bins.where(F.col("bin_set") == bin_set).select("bin_id")), "bin_id", "left_semi")
        return al.slice_count_grid(own, slices, bins, bin_set)

    depth = al.stats_from_grid(grid(DEPTH_BINS), bins, DEPTH_BINS).select("sample_id", "total_reads", "median_bincount")
    return depth, fc.focal_report(al.counts_from_grid(grid(GAIN_BINS), bins, GAIN_BINS), tables.control_profile, tables.gene_catalog)


def watch_runs(spark: SparkSession, base: str, root: str, live: bool = True, every: str = lv.LIVE_TRIGGER, max_files_per_trigger: int | None = None):
    """Keep ``root/states`` and ``root/report`` current for every run that has new records or pair lines.

    ``states`` has a row for every slice of a run, ``report`` its focal gains after the latest slice;
    read them with :func:`read_states` and ``live.read_report``. The query runs until it is stopped,
    or with ``live=False`` until all data are in. Started again with the same ``root``, it goes on
    where it stopped. Bins are taken as they are when the query starts.
    """
    ship_package(spark)
    tables = Tables(spark, base)
    sink = lv.LiveSink(f"{root}/counts", f"{root}/checkpoint")

    def refresh(_batch: DataFrame, batch_id: int) -> None:
        new = spark.read.schema(CHANGES).parquet(f"{sink.path}/batch_id={batch_id}")
        changed = [r["sample_id"] for r in new.select("sample_id").distinct().collect()]  # runs, not reads
        if not changed:
            return
        counts = cut_lineage(lv.summed(lv.read_partials(spark, sink, CHANGES).where(F.col("sample_id").isin(changed))))
        depth, reports = states_from(counts, tables)
        reports = cut_lineage(reports)
        gains = fc.report_counts(reports, depth).withColumnRenamed("n_reported", "n_gains")
        states = depth.join(gains, "sample_id").select("sample_id.*", "total_reads", "median_bincount", "n_gains")
        lv.write_report(states, changed, f"{root}/states")
        latest = counts.groupBy("sample_id").agg(F.max("time_slice").alias("time_slice"))
        current = reports.withColumn("time_slice", F.col("sample_id.time_slice")).withColumn("sample_id", F.col("sample_id.sample_id"))
        lv.write_report(current.join(latest, ["sample_id", "time_slice"]), changed, f"{root}/report")

    changes = count_changes(run_events(spark, base, tables.genome_bins, max_files_per_trigger))
    return lv.run_stream(changes, lv.summed, sink, live=live, after_batch=refresh, merge=lv.summed, every=every, keyed=True)


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """What :func:`watch_runs` has found so far, one row for every slice of a run."""
    return lv.read_report(spark, f"{root}/states", STATE)
