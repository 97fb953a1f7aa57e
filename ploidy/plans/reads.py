"""Jobs over runs and the basecalled read listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.operators import alignments as al
from ploidy.operators import pores
from ploidy.operators import reads as rd
from ploidy.sources.tables import Tables


def validate_run_configs(spark: SparkSession, base: str) -> DataFrame:
    """Run parameter check with reasons, slice length, minute window and needed builds."""
    return rd.validate_run_configs(Tables(spark, base).sample_runs)


def rejected_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs that cannot be processed, with the first reason."""
    return rd.rejected_runs(Tables(spark, base).sample_runs)


def read_quality_length(spark: SparkSession, base: str) -> DataFrame:
    """Reads with mean quality >= 10 and length <= 15000."""
    return rd.read_quality_length(Tables(spark, base).seq_reads)


def time_range_reads(spark: SparkSession, base: str) -> DataFrame:
    """Reads inside the run's chosen minute window."""
    t = Tables(spark, base)
    return rd.time_range_reads(t.seq_reads, t.sample_runs)


def slice_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Reads assigned to the time slice of their run."""
    t = Tables(spark, base)
    return rd.slice_schedule(t.seq_reads, t.sample_runs)


def incremental_read_ids(spark: SparkSession, base: str) -> DataFrame:
    """New read ids per directory snapshot of each run."""
    t = Tables(spark, base)
    return rd.incremental_read_ids(t.seq_reads, t.sample_runs)


def unseen_late_reads(spark: SparkSession, base: str) -> DataFrame:
    """Reads listed only after a run's last snapshot."""
    t = Tables(spark, base)
    return rd.unseen_late_reads(t.seq_reads, t.sample_runs)


def duplex_candidate_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Template and complement candidates from the read listing."""
    return rd.duplex_candidate_pairs(Tables(spark, base).seq_reads)


def aligned_read_list(spark: SparkSession, base: str) -> DataFrame:
    """Listed reads with at least one mapped record in the same sample."""
    t = Tables(spark, base)
    return rd.aligned_read_list(t.seq_reads, t.alignments)


def read_yield_summary(spark: SparkSession, base: str) -> DataFrame:
    """Reads, bases, N50 and median quality per sample and slice."""
    t = Tables(spark, base)
    return rd.read_yield_summary(t.seq_reads, t.sample_runs)


def read_n50_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Per whole run: distinct reads, bases, N50 and median quality, for run-level QC."""
    return rd.run_yield_summary(Tables(spark, base).seq_reads)


def read_length_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate read-length deciles per sample."""
    return rd.read_length_quantiles_approx(Tables(spark, base).seq_reads)


def slice_read_counts(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the live slice counts: reads, passing reads and bases per sample and slice."""
    t = Tables(spark, base)
    reads = rd.distinct_reads(t.seq_reads.select("read_id", "sample_id", "start_time", "read_length", "mean_qscore"))
    return rd.slice_counts(rd.with_slices(reads, t.sample_runs))


def sample_qc_report(spark: SparkSession, base: str) -> DataFrame:
    """One quality line per run: reads, passing share, used records, duplex ids, bin depth, config check."""
    t = Tables(spark, base)
    runs = rd.validate_run_configs(t.sample_runs).select("sample_id", "ok")
    reads = rd.distinct_reads(t.seq_reads.select("read_id", "sample_id", "read_length", "mean_qscore"))
    read_stats = reads.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_reads"), F.sum(F.when(rd.passing(), 1).otherwise(0)).alias("_pass")
    )
    dup = al.excluded_pair_ids(t.duplex_pairs).groupBy("sample_id").agg(F.count(F.lit(1)).alias("duplex_ids"))
    # every used record is counted once, in its bin or as unbinned (bins do not overlap), so
    # the bin statistics also give the used-record count without another pass over the records
    stats = al.cnv_bin_stats(t.alignments, t.duplex_pairs, t.genome_bins, "5k").select(
        "sample_id", "median_bincount", (F.col("total_reads") + F.col("n_unbinned")).alias("n_used")
    )
    return (
        runs.join(read_stats, "sample_id", "left")
        .join(dup, "sample_id", "left")
        .join(stats, "sample_id", "left")
        .select(
            "sample_id",
            F.coalesce("n_reads", F.lit(0)).cast("bigint").alias("n_reads"),
            F.when(F.col("n_reads") > 0, F.col("_pass") / F.col("n_reads")).alias("pass_frac"),
            F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"),
            F.coalesce("duplex_ids", F.lit(0)).cast("bigint").alias("duplex_ids"),
            "median_bincount",
            "ok",
        )
    )


def pore_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """How busy the channels are in each time slice of a run, to decide whether it is worth continuing."""
    t = Tables(spark, base)
    return pores.pore_occupancy(t.seq_reads, t.sample_runs)
