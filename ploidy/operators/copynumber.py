"""Copy-number chain on the 5k bins: Laplace ratio, GC correction, bad-bin removal,
outlier smoothing, segmentation, segment merging and per-bin segment values.

Native DataFrame steps carry the per-bin arithmetic; the three steps that are
sequential by nature (GC regression, segmentation, merging) run as grouped maps with one
sample (or one arm of one sample) per group, so a group is bounded by the bin set
(thousands of rows), never by read depth. Groups run in parallel across the cohort.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ploidy.functions.lowess import lowess_at
from ploidy.functions.segmentation import MAD_SCALE, cbs, group_seed, join_alike, merge_short, sd_undo
from ploidy.operators.bins import arm_order, bins_of_set, good_bins
from ploidy.operators.joins import broadcast_checked
from ploidy.session import ship_package

CNV_BIN_SET = "5k"
GC_SPAN = 0.05
ALPHA = 0.02
NPERM = 1000
UNDO_SD = 0.5
MIN_WIDTH = 4
SEED = 25
SMOOTH_REGION = 10
OUTLIER_SD = 4.0
SMOOTH_SD = 2.0
STANDIN_BLOCK = 10

# Share of the smallest differences between neighbouring bins that the trimmed deviation uses, and
# the factor that makes up for the rest under normal noise.
TRIM_SHARE, TRIM_FACTOR = 0.95, 1.3178

SEGMENT_COLUMNS = ["chrom_arm", "loc_start", "loc_end", "num_mark", "seg_mean", "seg_start", "seg_end"]
SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("chrom_arm", T.StringType()),
        T.StructField("loc_start", T.LongType()),
        T.StructField("loc_end", T.LongType()),
        T.StructField("num_mark", T.LongType()),
        T.StructField("seg_mean", T.DoubleType()),
        T.StructField("seg_start", T.LongType()),
        T.StructField("seg_end", T.LongType()),
    ]
)


def laplace_ratio(counts: DataFrame) -> DataFrame:
    """``(bincount + 1) / mean(bincount + 1)`` over every bin of the sample (bad bins included)."""
    w = Window.partitionBy("sample_id")
    a = F.col("bincount") + 1
    return counts.select("sample_id", "bin_id", "bincount", (a / F.avg(a).over(w)).alias("ratio"))


def gc_lowess(laplace: DataFrame, bin_gc: DataFrame, span: float = GC_SPAN) -> DataFrame:
    """GC-corrected ratio: ``exp(ln ratio - fit)`` with a LOWESS fit of ln ratio on GC per sample."""
    gc = broadcast_checked(bin_gc.select("bin_id", "gc_content"))
    rows = laplace.join(gc, "bin_id", "left").select("sample_id", "bin_id", "gc_content", "ratio")
    schema = "sample_id string, bin_id bigint, gc_content double, ratio double, lowratio double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[["sample_id", "bin_id", "gc_content", "ratio"]].copy()
        out["lowratio"] = np.nan
        ok = out["gc_content"].notna().to_numpy() & (out["ratio"].to_numpy() > 0)
        if ok.sum() >= 2:
            x = out.loc[ok, "gc_content"].to_numpy(dtype=float)
            y = np.log(out.loc[ok, "ratio"].to_numpy(dtype=float))
            out.loc[ok, "lowratio"] = np.exp(y - lowess_at(x, y, f=span, iters=3))
        return out

    ship_package(laplace.sparkSession)
    return rows.groupBy("sample_id").applyInPandas(fit, schema)


def gc_quantile(laplace: DataFrame, bin_gc: DataFrame) -> DataFrame:
    """Ratio over the median ratio of the sample's bins in the same GC percent bucket."""
    gc = broadcast_checked(bin_gc.select("bin_id", "gc_content"))
    rows = laplace.join(gc, "bin_id", "left").withColumn(
        "bucket", F.when(F.col("gc_content").isNotNull(), F.floor(F.col("gc_content") * 100).cast("int"))
    )
    med = rows.where(F.col("bucket").isNotNull()).groupBy("sample_id", "bucket").agg(F.median("ratio").alias("_m"))
    return rows.join(med, ["sample_id", "bucket"], "left").select(
        "sample_id", "bin_id", "bucket", F.try_divide(F.col("ratio"), F.col("_m")).alias("gcratio")
    )


def good_profile(corrected: DataFrame, genome_bins: DataFrame, bad_bins: DataFrame, bin_gc: DataFrame) -> DataFrame:
    """Per (sample, good bin): bin position, arm, good_row and the corrected ratio on log2 scale."""
    good = good_bins(genome_bins, bad_bins, CNV_BIN_SET).join(bin_gc.select("bin_id", "chrom_arm"), "bin_id", "left")
    good = broadcast_checked(good.select("bin_id", "bin_no", "chrom", "start", "good_row", "chrom_arm"))
    return corrected.join(good, "bin_id").withColumn("log2", F.log2("lowratio"))


def noise_mad(profile: DataFrame) -> DataFrame:
    """Scaled MAD of consecutive differences of the linear corrected ratio, over sqrt(2)."""
    vals = profile.where(F.col("lowratio").isNotNull())
    d = vals.withColumn("d", F.col("lowratio") - F.lag("lowratio").over(Window.partitionBy("sample_id").orderBy("bin_no")))
    d = d.where(F.col("d").isNotNull())
    med = d.groupBy("sample_id").agg(F.median("d").alias("_md"), F.count(F.lit(1)).alias("n_diffs"))
    mad = d.join(med, "sample_id").groupBy("sample_id", "n_diffs").agg(F.median(F.abs(F.col("d") - F.col("_md"))).alias("_mad"))
    samples = profile.select("sample_id").distinct()
    return samples.join(mad, "sample_id", "left").select(
        "sample_id",
        F.coalesce("n_diffs", F.lit(0)).cast("bigint").alias("n_diffs"),
        (F.lit(MAD_SCALE) * F.col("_mad") / F.sqrt(F.lit(2.0))).alias("noise"),
    )


def arm_level_summary(profile: DataFrame) -> DataFrame:
    """Median corrected log2 ratio per sample and arm."""
    return (
        profile.where(F.col("lowratio").isNotNull())
        .groupBy("sample_id", "chrom_arm")
        .agg(F.count(F.lit(1)).alias("n_bins"), F.median("log2").alias("median_log2"))
    )


def smooth_outliers(profile: DataFrame, region: int = SMOOTH_REGION, outlier_sd: float = OUTLIER_SD, smooth_sd: float = SMOOTH_SD) -> DataFrame:
    """Single-bin outliers of log2 pulled back toward their arm neighbourhood.

    Within each (sample, arm), in bin order: a value above the largest of its ``region``
    neighbours on each side by more than ``outlier_sd`` noise units becomes the window
    median plus ``smooth_sd`` units (symmetrically below). The noise unit is the
    sample's scaled MAD of log2 differences over sqrt(2). Pure window expressions.
    """
    vals = profile.where(F.col("log2").isNotNull())
    d = vals.withColumn("_d", F.col("log2") - F.lag("log2").over(Window.partitionBy("sample_id").orderBy("bin_no")))
    med = d.groupBy("sample_id").agg(F.median("_d").alias("_md"))
    sd = (
        d.join(med, "sample_id")
        .groupBy("sample_id")
        .agg((F.lit(MAD_SCALE) * F.median(F.abs(F.col("_d") - F.col("_md"))) / F.sqrt(F.lit(2.0))).alias("_sd"))
    )
    w = Window.partitionBy("sample_id", "chrom_arm").orderBy("bin_no")
    lo = F.max("log2").over(w.rowsBetween(-region, -1))
    hi = F.max("log2").over(w.rowsBetween(1, region))
    lo_min = F.min("log2").over(w.rowsBetween(-region, -1))
    hi_min = F.min("log2").over(w.rowsBetween(1, region))
    nb_max = F.greatest(lo, hi)
    nb_min = F.least(lo_min, hi_min)
    median = F.percentile("log2", 0.5).over(w.rowsBetween(-region, region))
    x = F.col("log2")
    smoothed = (
        F.when(nb_max.isNotNull() & (F.col("_sd") > 0) & (x > nb_max + outlier_sd * F.col("_sd")), median + smooth_sd * F.col("_sd"))
        .when(nb_min.isNotNull() & (F.col("_sd") > 0) & (x < nb_min - outlier_sd * F.col("_sd")), median - smooth_sd * F.col("_sd"))
        .otherwise(x)
    )
    return vals.join(sd, "sample_id", "left").withColumn("smoothed", smoothed).drop("_sd")


def index_segments(segments: DataFrame, arms: DataFrame) -> DataFrame:
    """Order a sample's segments by natural arm order then start; running seg_start/seg_end/segnum."""
    ordered = segments.join(broadcast_checked(arms.select("chrom_arm", "arm_order")), "chrom_arm", "left")
    w = Window.partitionBy("sample_id").orderBy(F.col("arm_order").asc_nulls_last(), "chrom_arm", "loc_start")
    run = F.sum("num_mark").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ordered.select(
        "sample_id",
        "chrom_arm",
        "loc_start",
        "loc_end",
        F.col("num_mark").cast("bigint").alias("num_mark"),
        "seg_mean",
        (run - F.col("num_mark") + 1).cast("bigint").alias("seg_start"),
        run.cast("bigint").alias("seg_end"),
        F.row_number().over(w).cast("bigint").alias("segnum"),
    )


def standin_bins(laplace: DataFrame, genome_bins: DataFrame, bad_bins: DataFrame, bin_gc: DataFrame, block: int = STANDIN_BLOCK) -> DataFrame:
    """Good bins with their log2 Laplace ratio and the number ``_blk`` of their block on the arm."""
    prof = good_profile(laplace.select("sample_id", "bin_id", F.col("ratio").alias("lowratio")), genome_bins, bad_bins, bin_gc)
    w = Window.partitionBy("sample_id", "chrom_arm").orderBy("bin_no")
    return prof.withColumn("_blk", F.floor((F.row_number().over(w) - 1) / block))


def trimmed_sd(bins: DataFrame, value: str) -> DataFrame:
    """Noise ``sd`` per sample from the smaller differences of neighbouring bins; null for a single bin."""
    d = F.abs(F.col(value) - F.lag(value).over(Window.partitionBy("sample_id").orderBy("bin_no")))
    diffs = bins.select("sample_id", d.alias("_d")).where(F.col("_d").isNotNull())
    ranked = diffs.withColumn("_rank", F.row_number().over(Window.partitionBy("sample_id").orderBy("_d")))
    # rint rounds halves to even
    ranked = ranked.withColumn("_m", F.rint(F.lit(TRIM_SHARE) * F.count(F.lit(1)).over(Window.partitionBy("sample_id"))))
    squares = ranked.where(F.col("_rank") <= F.col("_m")).groupBy("sample_id", "_m").agg(F.sum(F.col("_d") * F.col("_d")).alias("_s"))
    return squares.select("sample_id", F.sqrt(F.lit(TRIM_FACTOR) * F.col("_s") / (2 * F.col("_m"))).alias("sd"))


def undo_weak_splits(bins: DataFrame, undo: float = UNDO_SD) -> DataFrame:
    """Segments left after joining neighbouring blocks of ``standin_bins`` with levels under ``undo`` deviations apart."""
    rows = bins.select("sample_id", "chrom_arm", "bin_no", "start", "_blk", "log2").join(trimmed_sd(bins, "log2"), "sample_id", "left")
    schema = "sample_id string, chrom_arm string, loc_start bigint, loc_end bigint, num_mark bigint, level double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin_no")
        x, starts = pdf["log2"].to_numpy(), pdf["start"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(pdf["_blk"].to_numpy())) + 1).tolist(), len(pdf)]
        pieces = join_alike(x, list(zip(cuts, cuts[1:])), undo * float(pdf["sd"].iloc[0]))
        return pd.DataFrame(
            {
                "sample_id": pdf["sample_id"].iloc[0],
                "chrom_arm": pdf["chrom_arm"].iloc[0],
                "loc_start": [int(starts[a]) for a, _ in pieces],
                "loc_end": [int(starts[b - 1]) for _, b in pieces],
                "num_mark": [b - a for a, b in pieces],
                "level": [float(np.median(x[a:b])) for a, b in pieces],
            }
        )

    ship_package(bins.sparkSession)
    return rows.groupBy("sample_id", "chrom_arm").applyInPandas(run, schema)


def standin_segments(laplace: DataFrame, genome_bins: DataFrame, bad_bins: DataFrame, bin_gc: DataFrame, block: int = STANDIN_BLOCK) -> DataFrame:
    """Deterministic segments: blocks of ``block`` good bins per (sample, arm), mean log2 Laplace ratio."""
    prof = standin_bins(laplace, genome_bins, bad_bins, bin_gc, block)
    segs = prof.groupBy("sample_id", "chrom_arm", "_blk").agg(
        F.count(F.lit(1)).alias("num_mark"),
        F.min_by("start", "bin_no").alias("loc_start"),
        F.max_by("start", "bin_no").alias("loc_end"),
        F.avg("log2").alias("seg_mean"),
    )
    return index_segments(segs.drop("_blk"), arm_order(bin_gc))


def _expand_rows(segments: DataFrame) -> DataFrame:
    rows = segments.withColumn("good_row", F.explode(F.sequence(F.col("seg_start"), F.col("seg_end"))))
    return rows.withColumn("good_row", F.col("good_row").cast("int"))


def segment_means(segments: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean log2 corrected ratio over each segment's good rows (nulls skipped)."""
    rows = _expand_rows(segments.select("sample_id", "segnum", "num_mark", "seg_start", "seg_end"))
    vals = profile.select("sample_id", "good_row", "log2")
    return (
        rows.join(vals, ["sample_id", "good_row"], "left")
        .groupBy("sample_id", "segnum", "num_mark")
        .agg(F.avg("log2").alias("seg_mean"))
    )


def smallest_segment(segments: DataFrame) -> DataFrame:
    """Per sample, the segment to remove next: fewest bins, then smallest |mean|, then lowest number."""
    w = Window.partitionBy("sample_id").orderBy("num_mark", F.abs("seg_mean").asc_nulls_last(), "segnum")
    return segments.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("sample_id", "segnum", "num_mark", "seg_mean")


def segment_expand(segments: DataFrame, genome_bins: DataFrame, bad_bins: DataFrame) -> DataFrame:
    """Per (sample, good bin): ``2 ^ seg_mean`` of the segment whose row range covers it."""
    rows = _expand_rows(segments.select("sample_id", "segnum", "seg_mean", "seg_start", "seg_end"))
    good = broadcast_checked(good_bins(genome_bins, bad_bins, CNV_BIN_SET).select("bin_id", "good_row"))
    return rows.join(good, "good_row").select(
        "sample_id", "bin_id", "good_row", "segnum", F.pow(F.lit(2.0), F.col("seg_mean")).alias("seg_value")
    )


def _segments_to_pdf(sample_id: str, segs: list[dict]) -> pd.DataFrame:
    if not segs:
        return pd.DataFrame({c.name: pd.Series(dtype="object") for c in SEGMENT_SCHEMA.fields})
    out = pd.DataFrame(segs)
    out.insert(0, "sample_id", sample_id)
    return out[[f.name for f in SEGMENT_SCHEMA.fields]]


def _merge_job(segments: DataFrame, values: DataFrame, noise: DataFrame, how: str, min_width: int, undo: float) -> DataFrame:
    """Cogroup a sample's ordered segments with its per-row log2 values and apply a merge pass."""
    segs = segments.join(noise.select("sample_id", "noise"), "sample_id", "left").select(
        "sample_id", "segnum", *SEGMENT_COLUMNS, "noise"
    )
    vals = values.select("sample_id", "good_row", "log2")

    def run(seg_pdf: pd.DataFrame, val_pdf: pd.DataFrame) -> pd.DataFrame:
        if seg_pdf.empty:
            return _segments_to_pdf("", [])
        sid = seg_pdf["sample_id"].iloc[0]
        seg_pdf = seg_pdf.sort_values("segnum")
        n_rows = int(max(seg_pdf["seg_end"].max(), val_pdf["good_row"].max() if len(val_pdf) else 0))
        arr = np.full(n_rows, np.nan)
        if len(val_pdf):
            idx = val_pdf["good_row"].to_numpy(dtype=int) - 1
            arr[idx] = val_pdf["log2"].to_numpy(dtype=float)
        noise_v = seg_pdf["noise"].iloc[0]
        noise_v = float(noise_v) if noise_v is not None and not pd.isna(noise_v) else float("nan")
        recs = [
            {c: (r[c] if c in ("chrom_arm",) else (float(r[c]) if c == "seg_mean" else int(r[c]))) for c in SEGMENT_COLUMNS}
            for _, r in seg_pdf.iterrows()
        ]
        for r in recs:
            if r["seg_mean"] is None or pd.isna(r["seg_mean"]):
                r["seg_mean"] = float("nan")
        if how == "short":
            recs = merge_short(recs, arr, noise_v, min_width=min_width, undo=undo)
        recs = sd_undo(recs, arr, noise_v, undo=undo) if how in ("undo", "short") else recs
        out = _segments_to_pdf(sid, recs)
        out["seg_mean"] = out["seg_mean"].astype(float).where(np.isfinite(out["seg_mean"].astype(float)), None)
        return out

    ship_package(segments.sparkSession)
    merged = segs.groupBy("sample_id").cogroup(vals.groupBy("sample_id")).applyInPandas(run, SEGMENT_SCHEMA)
    w = Window.partitionBy("sample_id").orderBy("seg_start")
    return merged.withColumn("segnum", F.row_number().over(w).cast("bigint"))


def segment_sd_undo(segments: DataFrame, values: DataFrame, noise: DataFrame, undo: float = UNDO_SD) -> DataFrame:
    """Join neighbouring same-arm segments closer than ``undo * noise``, smallest gap first."""
    return _merge_job(segments, values, noise, "undo", MIN_WIDTH, undo)


def segment_merge_short(segments: DataFrame, values: DataFrame, noise: DataFrame, min_width: int = MIN_WIDTH, undo: float = UNDO_SD) -> DataFrame:
    """Remove segments shorter than ``min_width`` bins, then run the noise-scaled undo pass."""
    return _merge_job(segments, values, noise, "short", min_width, undo)


def cbs_segments(smoothed: DataFrame, arms: DataFrame, alpha: float = ALPHA, nperm: int = NPERM, seed: int = SEED, undo: float = UNDO_SD) -> DataFrame:
    """Circular binary segmentation of the smoothed log2 ratio per (sample, arm).

    Segment ends are the start coordinate of their last bin; means are of the smoothed
    values. Splits between levels less than ``undo`` trimmed deviations of the sample apart are taken
    back. Each group draws its permutations from a seed derived from (seed, sample,
    arm), so results do not depend on partitioning or task retries.
    """
    rows = smoothed.select("sample_id", "chrom_arm", "bin_no", "start", "smoothed").join(trimmed_sd(smoothed, "smoothed"), "sample_id", "left")
    schema = "sample_id string, chrom_arm string, loc_start bigint, loc_end bigint, num_mark bigint, seg_mean double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin_no")
        sid, arm = pdf["sample_id"].iloc[0], pdf["chrom_arm"].iloc[0]
        x = pdf["smoothed"].to_numpy(dtype=float)
        starts = pdf["start"].to_numpy()
        pieces = cbs(x, alpha=alpha, nperm=nperm, min_width=2, seed=group_seed(seed, str(sid), str(arm)))
        pieces = join_alike(x, pieces, undo * float(pdf["sd"].iloc[0]))
        return pd.DataFrame(
            {
                "sample_id": sid,
                "chrom_arm": arm,
                "loc_start": [int(starts[a]) for a, _ in pieces],
                "loc_end": [int(starts[b - 1]) for _, b in pieces],
                "num_mark": [b - a for a, b in pieces],
                "seg_mean": [float(x[a:b].mean()) for a, b in pieces],
            }
        )

    ship_package(smoothed.sparkSession)
    segs = rows.groupBy("sample_id", "chrom_arm").applyInPandas(run, schema)
    return index_segments(segs, arms)
