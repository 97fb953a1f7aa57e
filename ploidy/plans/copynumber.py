"""Copy-number jobs on the 5k bins: ratios, GC correction, smoothing, segments, profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ploidy.functions.segmentation import MAD_SCALE
from ploidy.operators import alignments as al
from ploidy.operators import bins as bn
from ploidy.operators import copynumber as cn
from ploidy.operators.joins import broadcast_checked
from ploidy.sources.tables import Tables, cut_lineage, fresh_work_path

# Samples with less noise have too few records for a call.
MIN_NOISE = 1e-6


class _Chain:
    """The shared front of the copy-number chain for one set of tables."""

    def __init__(self, spark: SparkSession, base: str, checkpoint: bool = True):
        self.t = Tables(spark, base)
        self.checkpoint = checkpoint
        self._counts: DataFrame | None = None
        self._lowess: DataFrame | None = None

    @property
    def counts(self) -> DataFrame:
        """Bin counts, written once to the checkpoint folder when the chain checkpoints.

        The counts are the only step that reads the alignment records; the GC fit and the
        stand-in segments both start from them, so with the checkpoint the records are
        scanned once per job however many branches follow.
        """
        if self._counts is None:
            t = self.t
            df = al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, cn.CNV_BIN_SET)
            self._counts = cut_lineage(df) if self.checkpoint else df
        return self._counts

    @property
    def laplace(self) -> DataFrame:
        return cn.laplace_ratio(self.counts)

    @property
    def lowess(self) -> DataFrame:
        if self._lowess is None:
            df = cn.gc_lowess(self.laplace, self.t.bin_gc)
            self._lowess = cut_lineage(df) if self.checkpoint else df
        return self._lowess

    def profile(self, corrected: DataFrame | None = None) -> DataFrame:
        t = self.t
        return cn.good_profile(corrected if corrected is not None else self.lowess, t.genome_bins, t.bad_bins, t.bin_gc)

    def standin(self) -> DataFrame:
        t = self.t
        return cn.standin_segments(self.laplace, t.genome_bins, t.bad_bins, t.bin_gc)


def laplace_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per sample: (count + 1) over its mean across all 5k bins."""
    return _Chain(spark, base).laplace


def gc_lowess(spark: SparkSession, base: str) -> DataFrame:
    """5k ratios corrected for GC content by a per-sample LOWESS fit."""
    return _Chain(spark, base, checkpoint=False).lowess


def gc_quantile(spark: SparkSession, base: str) -> DataFrame:
    """5k ratios over the median ratio of bins in the same GC percent bucket."""
    c = _Chain(spark, base)
    return cn.gc_quantile(c.laplace, c.t.bin_gc)


def noise_mad(spark: SparkSession, base: str) -> DataFrame:
    """Per-sample noise scale of the corrected ratio over good bins."""
    return cn.noise_mad(_Chain(spark, base).profile())


def arm_level_summary(spark: SparkSession, base: str) -> DataFrame:
    """Median corrected log2 ratio per sample and chromosome arm."""
    return cn.arm_level_summary(_Chain(spark, base).profile())


def smooth_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Log2 corrected ratio of good bins with single-bin outliers smoothed, per arm."""
    sm = cn.smooth_outliers(_Chain(spark, base).profile())
    return sm.select("sample_id", "bin_id", "chrom_arm", "good_row", "log2", "smoothed")


def arm_gain_loss_calls(spark: SparkSession, base: str, undo: float = 0.5) -> DataFrame:
    """Every chromosome arm called gain, loss or neutral by its median level.

    Levels closer to 0 than ``undo`` times the sample's noise are neutral. Samples with next to no
    noise have too few records for a call.
    """
    return _arm_calls(_Chain(spark, base).profile(), undo)


def _level_call(level: Column, noise: Column, undo: float) -> Column:
    """Gain, loss or neutral; null for a sample with next to no noise."""
    return F.when(noise >= MIN_NOISE, F.when((level == 0) | (F.abs(level) < undo * noise), "neutral").when(level > 0, "gain").when(level < 0, "loss"))


def arm_calls_from(counts: DataFrame, t: Tables) -> DataFrame:
    """The calls of ``arm_gain_loss_calls`` from bin counts that are at hand."""
    corrected = cut_lineage(cn.gc_lowess(cn.laplace_ratio(counts), t.bin_gc))
    return _arm_calls(cn.good_profile(corrected, t.genome_bins, t.bad_bins, t.bin_gc))


def _arm_calls(prof: DataFrame, undo: float = 0.5) -> DataFrame:
    arms = cn.arm_level_summary(prof).join(cn.noise_mad(prof).select("sample_id", "noise"), "sample_id")
    return arms.select("sample_id", "chrom_arm", "median_log2", "noise", _level_call(F.col("median_log2"), F.col("noise"), undo).alias("call"))


def segment_index(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in segments (blocks of ten good bins per arm) with running indices in natural arm order."""
    return _Chain(spark, base).standin()


def segment_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean log2 corrected ratio over each stand-in segment's good rows."""
    c = _Chain(spark, base)
    return cn.segment_means(c.standin(), c.profile())


def segment_sd_undo(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in segments after joining neighbours closer than half the noise scale."""
    c = _Chain(spark, base)
    prof = c.profile()
    out = cn.segment_sd_undo(c.standin(), prof, cn.noise_mad(prof))
    return out.select("sample_id", "segnum", "chrom_arm", "loc_start", "loc_end", "num_mark", "seg_mean", "seg_start", "seg_end")


def undo_weak_splits(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in segments after taking back splits between levels that are too alike for the sample's noise."""
    c = _Chain(spark, base)
    return cn.undo_weak_splits(cn.standin_bins(c.laplace, c.t.genome_bins, c.t.bad_bins, c.t.bin_gc))


def smallest_segment(spark: SparkSession, base: str) -> DataFrame:
    """Per sample, the stand-in segment a short-segment pass would remove first."""
    return cn.smallest_segment(_Chain(spark, base).standin())


def segment_expand(spark: SparkSession, base: str) -> DataFrame:
    """Per good bin, the linear value of the stand-in segment covering it."""
    c = _Chain(spark, base)
    return cn.segment_expand(c.standin(), c.t.genome_bins, c.t.bad_bins)


def _segmented(c: _Chain):
    """Profile, values indexed by position among usable good bins, noise and CBS segments."""
    prof = c.profile().where(F.col("lowratio").isNotNull())
    arms = bn.arm_order(c.t.bin_gc)
    # rows that carry a value, numbered in natural arm order then bin order
    prof = prof.join(F.broadcast(arms.select("chrom_arm", "arm_order")), "chrom_arm", "left").withColumn(
        "value_row",
        F.row_number().over(Window.partitionBy("sample_id").orderBy(F.col("arm_order").asc_nulls_last(), "chrom_arm", "bin_no")),
    )
    noise = cn.noise_mad(prof)
    smoothed = cn.smooth_outliers(prof)
    segs = cn.cbs_segments(smoothed, arms)
    values = prof.select("sample_id", F.col("value_row").alias("good_row"), "log2")
    return prof, values, noise, segs


def cbs_segments(spark: SparkSession, base: str) -> DataFrame:
    """Circular binary segmentation of each sample's smoothed log2 ratio per chromosome arm."""
    _, _, _, segs = _segmented(_Chain(spark, base))
    return segs


def segment_merge_short(spark: SparkSession, base: str) -> DataFrame:
    """Segmentation followed by removal of segments shorter than four bins and the undo pass."""
    _, values, noise, segs = _segmented(_Chain(spark, base))
    return cn.segment_merge_short(segs, values, noise)


def copy_number_profile(spark: SparkSession, base: str) -> DataFrame:
    """Whole copy-number chain; one row per sample and good bin with its segment value.

    A bin without a GC value has no corrected ratio and takes part in no segment; it gets the
    segment before it on its chromosome arm, or else the one after it.
    """
    return _segment_values(_Chain(spark, base))


def _segment_values(c: _Chain) -> DataFrame:
    prof, values, noise, segs = _segmented(c)
    merged = cut_lineage(cn.segment_merge_short(segs, values, noise))
    rows = merged.withColumn("value_row", F.explode(F.sequence(F.col("seg_start"), F.col("seg_end"))))
    rows = rows.withColumn("value_row", F.col("value_row").cast("int"))
    valued = prof.select("sample_id", "bin_id", "value_row").join(
        rows.select("sample_id", "value_row", F.struct("segnum", "seg_mean").alias("_seg")), ["sample_id", "value_row"]
    )
    arm = Window.partitionBy("sample_id", "chrom_arm").orderBy("bin_no")
    before = F.last("_seg", ignorenulls=True).over(arm.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("_seg", ignorenulls=True).over(arm.rowsBetween(0, Window.unboundedFollowing))
    full = c.profile().join(valued.drop("value_row"), ["sample_id", "bin_id"], "left").withColumn("_seg", F.coalesce(before, after))
    return full.withColumn("segnum", F.col("_seg.segnum")).withColumn("seg_mean_log2", F.col("_seg.seg_mean")).select(
        "sample_id",
        "bin_id",
        "chrom",
        "start",
        "chrom_arm",
        "good_row",
        "ratio",
        "lowratio",
        "segnum",
        "seg_mean_log2",
        F.pow(F.lit(2.0), F.col("seg_mean_log2")).alias("seg_value"),
    )


def cohort_gain_loss_frequency(spark: SparkSession, base: str, undo: float = 0.5) -> DataFrame:
    """For every good bin, in how many tumours of the cohort it lies in a gained and in a lost segment.

    Every tumour weighs the same. Tumours with too few records for a call don't count.
    """
    c = _Chain(spark, base)
    t = c.t
    noise = cn.noise_mad(c.profile()).where(F.col("noise") >= MIN_NOISE).select("sample_id", "noise")
    tumours = cut_lineage(noise.join(t.sample_runs.where(~F.col("is_control")).select("sample_id"), "sample_id", "left_semi"))
    called = _segment_values(c).join(broadcast_checked(tumours, grows=True), "sample_id")
    called = called.withColumn("_call", _level_call(F.col("seg_mean_log2"), F.col("noise"), undo))
    per_bin = called.groupBy("bin_id").agg(F.count_if(F.col("_call") == "gain").alias("n_gain"), F.count_if(F.col("_call") == "loss").alias("n_loss"))
    good = bn.good_bins(t.genome_bins, t.bad_bins, cn.CNV_BIN_SET).select("bin_id", "chrom", "start", "end")
    rows = good.join(per_bin, "bin_id", "left").fillna(0, ["n_gain", "n_loss"])
    return rows.select("bin_id", "chrom", "start", "end", F.lit(tumours.count()).cast("bigint").alias("n_samples"), "n_gain", "n_loss")


def bad_bins_build(spark: SparkSession, base: str, out: str | None = None, max_dev: float = 3.0) -> DataFrame:
    """Judge every 5k bin by the pooled depth of the cohort's own control runs.

    A bin is bad if its depth, corrected for GC content, lies further from its chromosome's median than
    ``max_dev`` times the usual spread; so are bins of chrY and bins without a corrected depth. ``out``
    (which must not exist) gets the bad bins in the form of the table ``bad_bins``. With too few
    records to tell, ``is_bad`` is null.
    """
    t = Tables(spark, base)
    controls = t.sample_runs.where("is_control").select("sample_id")
    used = al.used_records(t.alignments.join(controls, "sample_id", "left_semi"), t.duplex_pairs)
    counted = bn.assign_bins(used, t.genome_bins, cn.CNV_BIN_SET, how="inner").groupBy("bin_id").agg(F.count(F.lit(1)).alias("bincount"))
    bins = bn.bins_of_set(t.genome_bins, cn.CNV_BIN_SET).select("bin_id", "bin_no", "chrom")
    pooled = cut_lineage(bins.join(counted, "bin_id", "left").fillna(0, "bincount").withColumn("sample_id", F.lit("controls")))
    low = cn.gc_lowess(cn.laplace_ratio(pooled), t.bin_gc).select("bin_id", F.log2("lowratio").alias("_log2"))
    levels = pooled.join(low, "bin_id")
    judged = levels.withColumn("deviation", F.col("_log2") - F.median("_log2").over(Window.partitionBy("chrom")))
    # One row per bin of a set of fixed size.
    spread = MAD_SCALE * F.median(F.when(F.col("chrom") != "chrY", F.abs("deviation"))).over(Window.partitionBy())
    judged = judged.withColumn("_spread", spread)
    beyond = F.when(F.col("_spread") >= MIN_NOISE, F.abs("deviation") > max_dev * F.col("_spread"))
    is_bad = F.when((F.col("chrom") == "chrY") | F.col("deviation").isNull(), F.lit(True)).otherwise(beyond)
    judged = cut_lineage(judged.select("bin_id", "bin_no", "bincount", "deviation", is_bad.alias("is_bad")))
    out = out or f"{fresh_work_path(spark, 'bad_bins')}/bad_bins.parquet"
    judged.where("is_bad").select(F.lit(cn.CNV_BIN_SET).alias("bin_set"), "bin_no").write.parquet(out)
    return judged
