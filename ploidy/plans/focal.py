"""Focal amplification jobs on the 50k bins against the control profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.operators import alignments as al
from ploidy.operators import focal as fc
from ploidy.operators.amplicons import amplicon_groups as group_amplicons
from ploidy.operators.losses import gene_loss_calls as call_gene_losses
from ploidy.sources.tables import Tables, cut_lineage, fresh_work_path

FOCAL_BIN_SET = "50k"


def _counts_50k(t: Tables) -> DataFrame:
    return al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, FOCAL_BIN_SET)


def half_round(spark: SparkSession, base: str) -> DataFrame:
    """Control proportions rounded to half precision, as the focal caller stores them."""
    return fc.half_round_control(Tables(spark, base).control_profile)


def control_floor(spark: SparkSession, base: str) -> DataFrame:
    """Autosomal control bins above the 0.2th-percentile coverage floor."""
    return fc.control_floor(Tables(spark, base).control_profile).select(
        "bin_id", "chromosome", "start", "proportion_half", "c5"
    )


def flag_genes(spark: SparkSession, base: str) -> DataFrame:
    """Control bins whose gene text names a catalogue gene as a whole word."""
    t = Tables(spark, base)
    return fc.flag_genes(t.control_profile, t.gene_catalog)


def lost_important_bins(spark: SparkSession, base: str) -> DataFrame:
    """Important control bins removed by the coverage floor."""
    t = Tables(spark, base)
    return fc.lost_important_bins(t.control_profile, t.gene_catalog)


def control_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Each sample's normalised 50k depth over the half-rounded control on kept bins."""
    t = Tables(spark, base)
    return fc.control_ratio(_counts_50k(t), t.control_profile).select("sample_id", "bin_id", "chromosome", "start", "ratio")


def chrom_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Per-chromosome z of each sample's control ratio and of the control proportion."""
    t = Tables(spark, base)
    ratios = fc.control_ratio(_counts_50k(t), t.control_profile)
    return fc.chrom_zscore(ratios, t.control_profile).select("sample_id", "bin_id", "zval", "control_z")


def _runs(t: Tables, threshold: float = fc.FOCAL_THRESHOLD):
    ratios = fc.control_ratio(_counts_50k(t), t.control_profile)
    numbered = fc.number_kept_bins(ratios)
    return numbered, fc.focal_runs(numbered, threshold)


def focal_runs(spark: SparkSession, base: str) -> DataFrame:
    """Hits above the threshold in runs of at least two consecutive kept bins."""
    _, runs = _runs(Tables(spark, base))
    return runs.select("sample_id", "chromosome", "bin_id", "idx", "run_start_idx", "run_len")


def adjacency_veto(spark: SparkSession, base: str) -> DataFrame:
    """Per sample and chromosome with hits: whether two hits touch in genome coordinates."""
    _, runs = _runs(Tables(spark, base))
    return fc.adjacency_veto(runs)


def focal_flanks(spark: SparkSession, base: str) -> DataFrame:
    """Plot table of kept bins around each chromosome's hits."""
    t = Tables(spark, base)
    numbered, runs = _runs(t)
    flagged = fc.flag_genes(t.control_profile, t.gene_catalog)
    return fc.focal_flanks(numbered, runs, flagged)


def focal_amplification_report(spark: SparkSession, base: str) -> DataFrame:
    """Focal gains per sample against the control profile, catalogue genes flagged."""
    t = Tables(spark, base)
    return fc.focal_report(_counts_50k(t), t.control_profile, t.gene_catalog)


def focal_report_counts(spark: SparkSession, base: str) -> DataFrame:
    """Reported focal rows per sample, 0 for a sample without a focal gain."""
    samples = Tables(spark, base).alignments.select("sample_id")
    return fc.report_counts(focal_amplification_report(spark, base), samples)


def cohort_recurrent_gains(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue gene: how many samples carry a reported focal gain on it."""
    t = Tables(spark, base)
    report = fc.focal_report(_counts_50k(t), t.control_profile, t.gene_catalog)
    return fc.cohort_recurrent_gains(report, t.gene_catalog)


def control_profile_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """A control profile pooled from the cohort's own control runs, written to ``out`` (which must not exist).

    The table has the form of ``control_profile`` and can take its place in every focal job.
    """
    t = Tables(spark, base)
    controls = t.sample_runs.where("is_control").select("sample_id")
    used = al.used_records(t.alignments.join(controls, "sample_id", "left_semi"), t.duplex_pairs)
    out = out or f"{fresh_work_path(spark, 'control_profile')}/profile"
    fc.build_control_profile(used, t.genome_bins, t.control_profile, FOCAL_BIN_SET).write.parquet(out)
    return spark.read.parquet(out)


def gene_copy_table(spark: SparkSession, base: str) -> DataFrame:
    """Depth of every catalogue gene in every sample against the control, also below the focal threshold."""
    t = Tables(spark, base)
    return fc.gene_copy_table(cut_lineage(_counts_50k(t)), t.control_profile, t.gene_catalog)


def gene_loss_calls(spark: SparkSession, base: str) -> DataFrame:
    """Deletions of catalogue genes in every sample, which the focal report can't show."""
    t = Tables(spark, base)
    counts = cut_lineage(_counts_50k(t))
    report = fc.focal_report(counts, t.control_profile, t.gene_catalog)
    return call_gene_losses(counts, report, t.control_profile, t.gene_catalog, t.bin_gc)


def amplicon_groups(spark: SparkSession, base: str) -> DataFrame:
    """Amplified regions of every sample, with those that single reads join under one number."""
    t = Tables(spark, base)
    report = cut_lineage(fc.focal_report(_counts_50k(t), t.control_profile, t.gene_catalog))
    return group_amplicons(al.used_records(t.alignments, t.duplex_pairs), report, t.genome_bins, FOCAL_BIN_SET)


def gain_first_slice(spark: SparkSession, base: str) -> DataFrame:
    """For every reported gain, after which time slice of the run it was first seen and since when it stayed."""
    t = Tables(spark, base)
    slices = cut_lineage(t.alignments.select("sample_id", "time_slice").where(F.col("time_slice").isNotNull()).distinct())
    used = al.used_records(t.alignments, t.duplex_pairs)
    grid = al.slice_count_grid(al.slice_counts(used, t.genome_bins, FOCAL_BIN_SET), slices, t.genome_bins, FOCAL_BIN_SET)
    reports = fc.focal_report(al.counts_from_grid(grid, t.genome_bins, FOCAL_BIN_SET), t.control_profile, t.gene_catalog)
    return fc.gain_slices(reports, slices)


def write_focal_run(spark: SparkSession, base: str, out: str) -> None:
    """Write every focal output of a cohort under ``out`` (which must not exist).

    ``report/sample_id=<id>/``: the amplification report per sample; ``report_counts``:
    reported rows per sample (0 for a sample without gains); ``lost_important_bins``: catalogue
    bins the coverage floor removes; ``flanks/sample_id=<id>/``: the plot table around the
    hits. The 50k counts are checkpointed once and every output starts from them, so the
    alignment records are read a single time.
    """
    t = Tables(spark, base)
    counts = cut_lineage(_counts_50k(t))
    report = cut_lineage(fc.focal_report(counts, t.control_profile, t.gene_catalog))
    report.repartition("sample_id").write.partitionBy("sample_id").parquet(f"{out}/report")
    fc.report_counts(report, counts).write.parquet(f"{out}/report_counts")
    fc.lost_important_bins(t.control_profile, t.gene_catalog).write.parquet(f"{out}/lost_important_bins")
    numbered = fc.number_kept_bins(fc.control_ratio(counts, t.control_profile))
    flanks = fc.focal_flanks(numbered, fc.focal_runs(numbered), fc.flag_genes(t.control_profile, t.gene_catalog))
    flanks.repartition("sample_id").write.partitionBy("sample_id").parquet(f"{out}/flanks")
