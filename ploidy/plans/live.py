"""Live jobs run to the end of the available data; each returns the current answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.operators import focal as fc
from ploidy.sources.tables import Tables, fresh_work_path
from ploidy.streaming import live as lv
from ploidy.streaming import monitor


def live_slice_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Reads, passing reads and passing bases per sample and slice from the streamed read listing.

    The passing read ids of every batch are written per sample and slice next to the counts, and so are
    the reads that come too late for any slice.
    """
    t = Tables(spark, base)
    root = root or fresh_work_path(spark, "live_slice_counts")
    sink = lv.LiveSink.under(root, "slices")
    lv.live_slice_counts(spark, base, t.sample_runs, sink, lists=root)
    return lv.slice_counts_from(lv.read_partials(spark, sink, lv.SLICE_PARTIAL))


def stream_duplex_list(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Complement exclusion list grown batch by batch from the streamed pair lines."""
    root = root or fresh_work_path(spark, "stream_duplex_list")
    sink = lv.LiveSink.under(root, "duplex")
    lv.stream_duplex_list(spark, base, sink)
    return lv.exclusion_list_from(lv.read_partials(spark, sink, lv.DUPLEX_PARTIAL))


def _live_counts(spark: SparkSession, base: str, root: str, bin_set: str, after_batch=None) -> DataFrame:
    t = Tables(spark, base)
    dsink = lv.LiveSink.under(root, "duplex")
    csink = lv.LiveSink.under(root, f"bins_{bin_set}")
    lv.stream_duplex_list(spark, base, dsink)
    lv.live_bin_counts(spark, base, lambda: t.genome_bins, csink, bin_set=bin_set, after_batch=after_batch)
    excl = lv.exclusion_list_from(lv.read_partials(spark, dsink, lv.DUPLEX_PARTIAL))
    return lv.bin_counts_from(lv.read_partials(spark, csink, lv.BIN_PARTIAL), excl, t.genome_bins, bin_set)


def live_bin_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """5k bin counts kept current from streamed alignment records and pair lines."""
    root = root or fresh_work_path(spark, "live_bin_counts")
    return _live_counts(spark, base, root, "5k").select("sample_id", "bin_id", "bincount", "ratio")


def live_focal_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Focal amplification report from streamed records, refreshed when a run's last slice arrives."""
    t = Tables(spark, base)
    root = root or fresh_work_path(spark, "live_focal_report")
    dsink = lv.LiveSink.under(root, "duplex")
    csink = lv.LiveSink.under(root, "bins_50k")
    report_path = f"{root}/report"

    def current_report() -> DataFrame:
        excl = lv.exclusion_list_from(lv.read_partials(spark, dsink, lv.DUPLEX_PARTIAL))
        counts = lv.bin_counts_from(lv.read_partials(spark, csink, lv.BIN_PARTIAL), excl, t.genome_bins, "50k")
        return fc.focal_report(counts, t.control_profile, t.gene_catalog)

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        finished = lv.last_slice_reached(batch, t.sample_runs)
        if finished:
            lv.stream_duplex_list(spark, base, dsink)  # pair lines that came since the last look
            lv.write_report(current_report().where(F.col("sample_id").isin(finished)), finished, report_path)

    lv.stream_duplex_list(spark, base, dsink)
    lv.live_bin_counts(spark, base, lambda: t.genome_bins, csink, bin_set="50k", after_batch=refresh)
    return current_report()


def live_run_monitor(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Counted records, median bin count and focal gains of every run after each of its time slices.

    ``monitor.watch_runs`` does the same for as long as runs last.
    """
    root = root or fresh_work_path(spark, "live_run_monitor")
    monitor.watch_runs(spark, base, root, live=False)
    return monitor.read_states(spark, root)


def stream_site_frequency(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per-site methylation frequency kept current from streamed modification calls.

    How many sites are covered after each batch is kept beside it, see ``streaming.live.site_coverage``.
    """
    root = root or fresh_work_path(spark, "stream_site_frequency")
    sink = lv.LiveSink.under(root, "calls")
    lv.stream_site_frequency(spark, base, sink, coverage=root)
    return lv.site_frequency_from(lv.read_partials(spark, sink, lv.CALL_PARTIAL))
