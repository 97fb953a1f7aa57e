"""Genome axis: chromosome sizes, bins, bad bins, arms and the per-bin lookups.

All inputs here are fixed dimension tables (tens of thousands of rows at most), so
global windows over them are cheap; the alignment side only ever meets them through
broadcast hash joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ploidy.functions.exprs import chrom_number, is_mapped
from ploidy.operators.joins import interval_join, memo_scalar


def clean_chrom_sizes(chrom_sizes: DataFrame) -> DataFrame:
    """One length per chromosome; for a repeated name the later line wins."""
    w = Window.partitionBy("chrom").orderBy(F.col("line_no").desc())
    return (
        chrom_sizes.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("chrom", "length")
    )


def chrom_sizes_with_bins(chrom_sizes: DataFrame, genome_bins: DataFrame) -> DataFrame:
    sizes = clean_chrom_sizes(chrom_sizes)
    marks = genome_bins.groupBy("chrom").agg(
        F.max(F.col("bin_set") == "5k").alias("has_bins_5k"),
        F.max(F.col("bin_set") == "50k").alias("has_bins_50k"),
    )
    return (
        sizes.join(marks, "chrom", "left")
        .select(
            "chrom",
            "length",
            F.coalesce("has_bins_5k", F.lit(False)).alias("has_bins_5k"),
            F.coalesce("has_bins_50k", F.lit(False)).alias("has_bins_50k"),
        )
    )


def chrom_offsets(chrom_sizes: DataFrame) -> DataFrame:
    """Offsets on one absolute axis: running length of the chromosomes before, in byte order of names."""
    sizes = clean_chrom_sizes(chrom_sizes)
    w = Window.orderBy("chrom")
    return sizes.select(
        "chrom",
        "length",
        F.coalesce(F.sum("length").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint").alias("offset"),
        F.sum("length").over(Window.partitionBy()).cast("bigint").alias("genome_size"),
    )


def bins_of_set(genome_bins: DataFrame, bin_set: str) -> DataFrame:
    return genome_bins.where(F.col("bin_set") == bin_set)


def bin_abspos(genome_bins: DataFrame) -> DataFrame:
    """Absolute plot position per bin: running width of the bins before it in file order."""
    w = Window.partitionBy("bin_set").orderBy("bin_no").rowsBetween(Window.unboundedPreceding, -1)
    return genome_bins.select(
        "bin_id",
        "bin_set",
        "bin_no",
        "chrom",
        "start",
        "end",
        F.coalesce(F.sum(F.col("end") - F.col("start")).over(w), F.lit(0)).cast("bigint").alias("abspos"),
    )


def bad_bin_numbers(bad_bins: DataFrame, bin_set: str) -> DataFrame:
    return bad_bins.where(F.col("bin_set") == bin_set).select("bin_no").distinct()


def good_bins(genome_bins: DataFrame, bad_bins: DataFrame, bin_set: str) -> DataFrame:
    """Bins of a set not listed as bad (by 1-based line), numbered 1.. as ``good_row``."""
    bins = bins_of_set(genome_bins, bin_set)
    kept = bins.join(F.broadcast(bad_bin_numbers(bad_bins, bin_set)), "bin_no", "left_anti")
    return kept.withColumn("good_row", F.row_number().over(Window.orderBy("bin_no")))


def chrom_borders(genome_bins: DataFrame, bad_bins: DataFrame, bin_set: str = "5k") -> DataFrame:
    """Plot axis: the last kept bin of each chromosome run and label midpoints between borders."""
    pos = bin_abspos(bins_of_set(genome_bins, bin_set))
    kept = pos.join(F.broadcast(bad_bin_numbers(bad_bins, bin_set)), "bin_no", "left_anti")
    w = Window.orderBy("bin_no")
    borders = kept.withColumn("_next", F.lead("chrom").over(w)).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("chrom"))
    )
    return borders.select(
        "chrom",
        F.col("abspos").alias("border_pos"),
        ((F.coalesce(F.lag("abspos").over(w), F.lit(0)) + F.col("abspos")) / 2.0).alias("mid_pos"),
    )


def arm_order(bin_gc: DataFrame) -> DataFrame:
    """Natural order of arms: chromosome number (X=23, Y=24), p before q, unknown last."""
    arms = bin_gc.select("chrom_arm").distinct()
    label = F.expr("substring(chrom_arm, 1, length(chrom_arm) - 1)")
    arms = arms.select(
        "chrom_arm",
        chrom_number(label).alias("chrom_no"),
        F.expr("substring(chrom_arm, length(chrom_arm), 1)").alias("arm"),
    )
    w = Window.orderBy(F.col("chrom_no").asc_nulls_last(), "arm", "chrom_arm")
    return arms.withColumn("arm_order", F.row_number().over(w))


def annotate_bins(
    genome_bins: DataFrame, bin_gc: DataFrame, bad_bins: DataFrame, control_profile: DataFrame
) -> DataFrame:
    """Attach GC, arm, bad mark and control values to each bin by key, with line-up checks."""
    bad = bad_bins.select("bin_set", "bin_no").distinct().withColumn("is_bad", F.lit(True))
    ctl = control_profile.select(
        "bin_id",
        F.col("chromosome").alias("_c_chrom"),
        F.col("start").alias("_c_start"),
        F.col("stop").alias("_c_stop"),
        F.col("reads").alias("control_reads"),
        F.col("proportion").alias("control_proportion"),
        F.lit(True).alias("_c_exists"),
    )
    gc = bin_gc.select("bin_id", "gc_content", "chrom_arm", F.lit(True).alias("_gc_exists"))
    j = genome_bins.join(gc, "bin_id", "left").join(bad, ["bin_set", "bin_no"], "left").join(ctl, "bin_id", "left")
    control_match = F.when(
        F.col("_c_exists"),
        (F.col("_c_chrom") == F.col("chrom")) & (F.col("_c_start") == F.col("start")) & (F.col("_c_stop") == F.col("end")),
    )
    arm_match = F.col("chrom_arm").startswith(F.regexp_replace("chrom", "^chr", ""))
    return j.select(
        "bin_id",
        "bin_set",
        "gc_content",
        "chrom_arm",
        F.coalesce("is_bad", F.lit(False)).alias("is_bad"),
        "control_reads",
        "control_proportion",
        control_match.alias("control_match"),
        arm_match.alias("arm_match"),
        F.coalesce("_gc_exists", F.lit(False)).alias("has_gc_row"),
    )


class BinLineUpError(ValueError):
    """Raised when bin annotations do not line up with the bins."""


def check_bin_annotations(annotated: DataFrame) -> DataFrame:
    """Fail when a control row disagrees with its bin or a bin has no GC row."""
    bad = annotated.agg(
        F.sum(F.when(F.col("control_match") == F.lit(False), 1).otherwise(0)).alias("control_mismatch"),
        F.sum(F.when(~F.col("has_gc_row"), 1).otherwise(0)).alias("missing_gc"),
    ).first()
    if (bad["control_mismatch"] or 0) > 0 or (bad["missing_gc"] or 0) > 0:
        raise BinLineUpError(
            f"{bad['control_mismatch']} control rows differ from their bin, {bad['missing_gc']} bins lack a GC row"
        )
    return annotated


# --- alignment records against bins -------------------------------------------------


def mapped_records(alignments: DataFrame) -> DataFrame:
    return alignments.where(is_mapped("flag"))


def semi_binned_chroms(alignments: DataFrame, genome_bins: DataFrame, bin_set: str = "5k") -> DataFrame:
    """Alignment records on chromosomes that carry bins of the set (exact name match)."""
    chroms = bins_of_set(genome_bins, bin_set).select(F.col("chrom").alias("rname")).distinct()
    return alignments.join(F.broadcast(chroms), "rname", "left_semi")


def assign_bins(records: DataFrame, genome_bins: DataFrame, bin_set: str, how: str = "left") -> DataFrame:
    """Strict lookup: the bin of the record's chromosome with ``start <= pos0 < end``.

    ``records`` must carry ``rname`` and ``pos0``; adds ``bin_id`` (null when no bin
    contains the position, with ``how='left'``).
    """
    bins = bins_of_set(genome_bins, bin_set).select(
        F.col("chrom").alias("_b_chrom"), F.col("start").alias("_b_start"), F.col("end").alias("_b_end"), "bin_id"
    )
    joined = interval_join(records, bins, ["rname"], ["_b_chrom"], "pos0", "_b_start", "_b_end", how=how)
    return joined.drop("_b_start", "_b_end")


def range_bin_assign(alignments: DataFrame, genome_bins: DataFrame, bin_set: str = "5k") -> DataFrame:
    recs = mapped_records(alignments).select(
        "qname", "sample_id", "flag", "rname", (F.col("pos") - 1).alias("pos0")
    )
    return assign_bins(recs, genome_bins, bin_set, how="left").select(
        "qname", "sample_id", "flag", "rname", "pos0", "bin_id"
    )


def unbinned_per_sample(assigned: DataFrame) -> DataFrame:
    """Per sample, records that fell in no bin."""
    return assigned.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(F.col("bin_id").isNull(), 1).otherwise(0)).cast("bigint").alias("n_unbinned"),
    )


def asof_bin_assign(
    alignments: DataFrame, chrom_sizes: DataFrame, genome_bins: DataFrame, bin_set: str = "5k"
) -> DataFrame:
    """Compatible lookup on the absolute axis: greatest bin start not above the position.

    Bins are sorted by ``(abs_start, bin_no)``; for equal starts only the last can win.
    Consecutive distinct starts close each bin into ``[abs_start, next_abs_start)``, which
    turns the floor search into an interval join. Positions at or past the last start, and
    positions below the first start (the wrap-around case), take the last bin.
    """
    offsets = F.broadcast(chrom_offsets(chrom_sizes).select("chrom", "offset"))
    bins = bins_of_set(genome_bins, bin_set).join(offsets, "chrom").select(
        "bin_id", "bin_no", (F.col("offset") + F.col("start")).alias("abs_start")
    )
    last_per_start = bins.groupBy("abs_start").agg(F.max_by("bin_id", "bin_no").alias("bin_id"), F.max("bin_no").alias("bin_no"))
    w = Window.orderBy("abs_start")
    closed = last_per_start.withColumn("abs_end", F.lead("abs_start").over(w))
    ends = memo_scalar(
        closed,
        "ends",
        lambda d: d.agg(
            F.min("abs_start").alias("first_start"),
            F.max("abs_start").alias("last_start"),
            F.max_by("bin_id", "abs_start").alias("last_bin"),
        ).first(),
    )
    finite = closed.where(F.col("abs_end").isNotNull()).select(
        F.lit("all").alias("_axis"), F.col("abs_start").alias("_a_start"), F.col("abs_end").alias("_a_end"), F.col("bin_id").alias("_a_bin")
    )
    binned_chroms = bins_of_set(genome_bins, bin_set).select(F.col("chrom").alias("rname")).distinct()
    recs = (
        mapped_records(alignments)
        .join(F.broadcast(binned_chroms), "rname", "left_semi")
        .join(offsets.withColumnRenamed("chrom", "rname"), "rname")
        .select("qname", "sample_id", "flag", "rname", "pos", (F.col("offset") + F.col("pos") - 1).alias("abs_pos"))
        .withColumn("_axis", F.lit("all"))
    )
    # The closed intervals cover exactly [first start, last start); a record outside them finds
    # no interval in the left join and takes the last bin, so the records are read in one pass.
    joined = interval_join(recs, finite, ["_axis"], ["_axis"], "abs_pos", "_a_start", "_a_end", how="left")
    bin_id = F.coalesce(F.col("_a_bin"), F.lit(ends["last_bin"]).cast("bigint"))
    return joined.select("qname", "sample_id", "flag", "rname", "pos", bin_id.alias("bin_id"))
