"""Alignment records: filters, duplex exclusion, bin counts, summaries, sorted export, ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ploidy.functions.exprs import FLAG_SECONDARY, FLAG_SUPPLEMENTARY, FLAG_UNMAPPED, has_flag, second_field
from ploidy.operators.bins import assign_bins, bins_of_set
from ploidy.operators.joins import anti_join, broadcast_checked, exact_median, interval_join, memo_scalar
from ploidy.sources.tables import cut_lineage

MIN_SCORE = 120
MIN_MAPQ = 1


def passes_filter(min_score: int = MIN_SCORE, min_mapq: int = MIN_MAPQ) -> Column:
    """``mapq >= min_mapq`` and an alignment score ``>= min_score`` (a missing score fails)."""
    return (F.col("mapq") >= min_mapq) & (F.col("aln_score") >= min_score)


def filter_alignments(alignments: DataFrame, min_score: int = MIN_SCORE, min_mapq: int = MIN_MAPQ) -> DataFrame:
    """Records good enough in mapping quality and alignment score."""
    return alignments.where(passes_filter(min_score, min_mapq))


def excluded_pair_ids(duplex_pairs: DataFrame) -> DataFrame:
    """(sample_id, read_id) of every complement named by a pair line, with line statistics."""
    return (
        duplex_pairs.select("sample_id", "time_slice", second_field("pair_line").alias("read_id"))
        .where(F.col("read_id").isNotNull())
        .groupBy("sample_id", "read_id")
        .agg(F.min("time_slice").alias("first_slice"), F.count(F.lit(1)).alias("n_lines"))
    )


def anti_duplex(records: DataFrame, duplex_pairs: DataFrame) -> DataFrame:
    """Drop records whose read is the complement of a duplex pair of the same sample."""
    ids = excluded_pair_ids(duplex_pairs).select("sample_id", F.col("read_id").alias("qname"))
    return anti_join(records, ids, ["sample_id", "qname"])


def used_records(
    alignments: DataFrame, duplex_pairs: DataFrame, min_score: int = MIN_SCORE, min_mapq: int = MIN_MAPQ
) -> DataFrame:
    """Records that count: filtered by score and quality, duplex complements removed. Adds the 0-based ``pos0``."""
    recs = filter_alignments(alignments, min_score, min_mapq).withColumn("pos0", F.col("pos") - 1)
    return anti_duplex(recs, duplex_pairs)


# Bin key of records that fall in no bin (bin ids are never negative).
UNBINNED_KEY = -(2**63)


def sample_bin_grid(samples: DataFrame, bins: DataFrame, order: str = "bin_no") -> DataFrame:
    """Every (sample, bin) pair without a cross join.

    Bins are numbered 1..n; each sample row expands to ``sequence(1, n)`` and meets its
    bin through an equi-join on that number, so the output is built row by row and the
    bins side is a broadcast dimension.
    """
    numbered = bins.withColumn("_bin_idx", F.row_number().over(Window.orderBy(order)))
    n = memo_scalar(bins, "count", lambda d: d.count())
    grid = samples.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_bin_idx"))
    return grid.join(broadcast_checked(numbered), "_bin_idx").drop("_bin_idx")


def bin_count_grid(
    alignments: DataFrame,
    duplex_pairs: DataFrame,
    genome_bins: DataFrame,
    bin_set: str = "5k",
    min_score: int = MIN_SCORE,
    min_mapq: int = MIN_MAPQ,
) -> DataFrame:
    """One row per (sample, bin of the set): ``bincount`` plus the sample's ``total_reads``
    (used records in bins) and ``n_unbinned`` (used records in no bin), zero-filled.

    The record side is never shuffled whole: the bin lookup is a broadcast join, and
    counts are partially aggregated per (sample, bin) before the shuffle, so a hot
    sample or an amplified locus only adds map-side work. Every sample of ``alignments``
    gets its rows, also one without a single used record.
    """
    used = used_records(alignments, duplex_pairs, min_score, min_mapq)
    assigned = assign_bins(used, genome_bins, bin_set, how="left")
    # Records in no bin are counted under a sentinel key instead of a null one, and no consumer
    # filters the aggregate: the per-sample totals and the grid join then read one and the same
    # shuffle, so the record table is scanned and shuffled once (a filtered copy would be planned
    # as a second aggregation over a second scan).
    counts = assigned.groupBy("sample_id", F.coalesce("bin_id", F.lit(UNBINNED_KEY)).alias("bin_id")).agg(
        F.count(F.lit(1)).alias("bincount")
    )
    return fill_grid(alignments.select("sample_id").distinct(), counts, genome_bins, bin_set)


def slice_count_grid(counts: DataFrame, slices: DataFrame, genome_bins: DataFrame, bin_set: str = "5k") -> DataFrame:
    """The grid of ``bin_count_grid`` as it stood after each time slice of a sample.

    ``counts`` says how many records ``n`` of a (sample_id, time_slice) lie in a ``bin_id``, see
    :func:`slice_counts`; ``slices`` holds the distinct (sample_id, time_slice) pairs. In the result
    ``sample_id`` is a struct of both and stands for all records up to that slice, so the count,
    statistics and focal operators take it as if every state of a run were a sample.
    """
    later = slices.select("sample_id", F.col("time_slice").alias("_until"))
    state = F.struct("sample_id", F.col("_until").alias("time_slice")).alias("sample_id")
    summed = counts.join(later, "sample_id").where(F.col("time_slice") <= F.col("_until")).groupBy(state, "bin_id").agg(F.sum("n").alias("bincount"))
    return fill_grid(slices.select(F.struct("sample_id", "time_slice").alias("sample_id")), summed, genome_bins, bin_set)


def slice_counts(used: DataFrame, genome_bins: DataFrame, bin_set: str) -> DataFrame:
    """Records that count, by sample, time slice and bin."""
    assigned = assign_bins(used, genome_bins, bin_set, how="left")
    return assigned.groupBy("sample_id", "time_slice", F.coalesce("bin_id", F.lit(UNBINNED_KEY)).alias("bin_id")).agg(F.count(F.lit(1)).alias("n"))


def fill_grid(samples: DataFrame, counts: DataFrame, genome_bins: DataFrame, bin_set: str) -> DataFrame:
    """Every bin of every sample with its count (0 if it has none) and the sample's totals."""
    binned = F.col("bin_id") != UNBINNED_KEY
    per_sample = counts.groupBy("sample_id").agg(
        F.sum(F.when(binned, F.col("bincount")).otherwise(0)).cast("bigint").alias("total_reads"),
        F.sum(F.when(~binned, F.col("bincount")).otherwise(0)).cast("bigint").alias("n_unbinned"),
    )
    samples = samples.join(per_sample, "sample_id", "left").select(
        "sample_id",
        F.coalesce("total_reads", F.lit(0)).cast("bigint").alias("total_reads"),
        F.coalesce("n_unbinned", F.lit(0)).cast("bigint").alias("n_unbinned"),
    )
    bins = bins_of_set(genome_bins, bin_set).select("bin_id", "bin_no", "chrom", "start", "end")
    grid = sample_bin_grid(samples, bins)
    return grid.join(counts, ["sample_id", "bin_id"], "left").withColumn(
        "bincount", F.coalesce("bincount", F.lit(0)).cast("bigint")
    )


def counts_from_grid(grid: DataFrame, genome_bins: DataFrame, bin_set: str = "5k") -> DataFrame:
    """Count table: ``ratio`` = count / mean count of the sample over all bins of the set."""
    n_bins = memo_scalar(bins_of_set(genome_bins, bin_set), "count", lambda d: d.count())
    mean = F.col("total_reads") / F.lit(float(n_bins))
    return grid.select(
        "sample_id",
        "bin_id",
        "chrom",
        "start",
        "end",
        "bincount",
        F.when(F.col("total_reads") > 0, F.col("bincount") / mean).alias("ratio"),
    )


def stats_from_grid(grid: DataFrame, genome_bins: DataFrame, bin_set: str = "5k") -> DataFrame:
    """Per-sample summary: totals, integer median bin count, bin coverage, unbinned records."""
    dims = memo_scalar(
        bins_of_set(genome_bins, bin_set),
        "dims",
        lambda d: d.agg(F.count(F.lit(1)).alias("n_bins"), F.countDistinct("chrom").alias("n_chroms_with_bins")).first(),
    )
    per = grid.groupBy("sample_id").agg(
        F.max("total_reads").alias("total_reads"),
        F.max("n_unbinned").alias("n_unbinned"),
        F.sum(F.when(F.col("bincount") == 0, 1).otherwise(0)).cast("bigint").alias("n_empty_bins"),
    )
    med = exact_median(grid, ["sample_id"], "bincount", "_median")
    return per.join(med, "sample_id", "left").select(
        "sample_id",
        "total_reads",
        F.col("_median").cast("bigint").alias("median_bincount"),
        F.lit(dims["n_bins"]).cast("bigint").alias("n_bins"),
        F.lit(dims["n_chroms_with_bins"]).cast("bigint").alias("n_chroms_with_bins"),
        "n_empty_bins",
        "n_unbinned",
    )


def cnv_bin_counts(
    alignments: DataFrame,
    duplex_pairs: DataFrame,
    genome_bins: DataFrame,
    bin_set: str = "5k",
    min_score: int = MIN_SCORE,
    min_mapq: int = MIN_MAPQ,
) -> DataFrame:
    """Used records counted into every bin of a set; ratio = count / mean count of the sample."""
    grid = bin_count_grid(alignments, duplex_pairs, genome_bins, bin_set, min_score, min_mapq)
    return counts_from_grid(grid, genome_bins, bin_set)


def bin_counts_of_sets(alignments: DataFrame, duplex_pairs: DataFrame, genome_bins: DataFrame, bin_sets: tuple[str, ...]) -> DataFrame:
    """The counts of ``cnv_bin_counts`` for several bin sets, told apart by ``bin_set``.

    A record finds its bins of all sets in one lookup, so the records are read once. The counts by
    sample and bin are checkpointed, as every set fills its own grid from them.
    """
    wanted = genome_bins.where(F.col("bin_set").isin(*bin_sets)).select(
        F.col("chrom").alias("_b_chrom"), F.col("start").alias("_b_start"), F.col("end").alias("_b_end"), "bin_id", "bin_set"
    )
    binned = interval_join(used_records(alignments, duplex_pairs), wanted, ["rname"], ["_b_chrom"], "pos0", "_b_start", "_b_end")
    counts = cut_lineage(binned.groupBy("sample_id", "bin_set", "bin_id").agg(F.count(F.lit(1)).alias("bincount")))
    samples = cut_lineage(alignments.select("sample_id").distinct())
    stacked = None
    for bin_set in bin_sets:
        grid = fill_grid(samples, counts.where(F.col("bin_set") == bin_set).drop("bin_set"), genome_bins, bin_set)
        own = counts_from_grid(grid, genome_bins, bin_set).withColumn("bin_set", F.lit(bin_set))
        stacked = own if stacked is None else stacked.unionByName(own)
    return stacked


def cnv_bin_stats(
    alignments: DataFrame,
    duplex_pairs: DataFrame,
    genome_bins: DataFrame,
    bin_set: str = "5k",
    min_score: int = MIN_SCORE,
    min_mapq: int = MIN_MAPQ,
) -> DataFrame:
    """Per-sample summary of a bin-count run."""
    grid = bin_count_grid(alignments, duplex_pairs, genome_bins, bin_set, min_score, min_mapq)
    return stats_from_grid(grid, genome_bins, bin_set)


def mapping_summary(alignments: DataFrame, min_score: int = MIN_SCORE, min_mapq: int = MIN_MAPQ) -> DataFrame:
    """Per sample: records by kind, records passing the filter, distinct reads, missing scores."""
    unm = has_flag("flag", FLAG_UNMAPPED)
    sec = has_flag("flag", FLAG_SECONDARY)
    sup = has_flag("flag", FLAG_SUPPLEMENTARY)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return alignments.groupBy("sample_id").agg(
        n(~unm & ~sec & ~sup).alias("n_primary"),
        n(sec).alias("n_secondary"),
        n(sup).alias("n_supplementary"),
        n(unm).alias("n_unmapped"),
        n(passes_filter(min_score, min_mapq)).alias("n_used"),
        F.countDistinct("qname").alias("n_reads"),
        n(F.col("aln_score").isNull()).alias("n_no_score"),
    )


def coordinate_sorted(alignments: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Records range-partitioned and sorted by (sample, chromosome with '*' last, pos, flag, qname).

    Adds ``rank``, the 1-based position of each row within its sample. A sample can be
    larger than any one task, so ranks are not computed with a window per sample:
    each range partition is sorted locally, rows get their offset inside the partition,
    and the per-(partition, sample) row counts (a tiny table) give each partition's
    starting rank for the sample. The sorted rows are checkpointed, so that counts and
    offsets come from the same partitions and the sort runs once.
    """
    base = alignments.select("sample_id", "rname", "pos", "flag", "qname", (F.col("rname") == "*").alias("_unmapped"))
    sort_cols = ["sample_id", "_unmapped", "rname", "pos", "flag", "qname"]
    ranged = base.repartitionByRange(n_partitions, *sort_cols) if n_partitions else base.repartitionByRange(*sort_cols)
    ordered = ranged.sortWithinPartitions(*sort_cols).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    ordered = cut_lineage(ordered)
    starts = ordered.groupBy("_pid", "sample_id").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("sample_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # At most one row for every partition and sample border.
    ranked = ordered.join(F.broadcast(starts.select("_pid", "sample_id", "_first", "_before")), ["_pid", "sample_id"])
    return ranked.select(
        "sample_id",
        "rname",
        "pos",
        "flag",
        "qname",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("rank"),
    )


def write_sorted_export(sorted_df: DataFrame, path: str) -> None:
    """Coordinate-sorted files, one folder per sample, rows in rank order inside each file.

    ``sorted_df`` comes from :func:`coordinate_sorted`, whose partitions already follow the ranks.

    ``path`` must not exist yet: an export never replaces files it did not write.
    """
    (
        sorted_df.sortWithinPartitions("sample_id", "rank")
        .write.partitionBy("sample_id")
        .parquet(path)
    )


def validate_alignments(alignments: DataFrame) -> DataFrame:
    """Adds ``reason`` (null for a valid record), ``pos0`` and ``is_primary``."""
    unm = has_flag("flag", FLAG_UNMAPPED)
    reason = (
        F.when(F.col("flag").isNull() | (F.col("flag") < 0) | (F.col("flag") > 4095), F.lit("flag"))
        .when(F.col("mapq").isNull() | (F.col("mapq") < 0) | (F.col("mapq") > 255), F.lit("mapq"))
        .when(unm & ((F.col("rname") != "*") | (F.col("pos") != 0)), F.lit("unmapped_position"))
        .when(~unm & ((F.col("rname") == "*") | (F.col("pos") < 1) | (F.col("cigar") == "*")), F.lit("mapped_position"))
        .when(F.col("rname").isNull() | F.col("pos").isNull() | F.col("cigar").isNull(), F.lit("missing"))
    )
    return alignments.select(
        "*",
        reason.alias("reason"),
        F.when(~unm, F.col("pos") - 1).alias("pos0"),
        (~has_flag("flag", FLAG_SECONDARY) & ~has_flag("flag", FLAG_SUPPLEMENTARY)).alias("is_primary"),
    )


def ingest_alignments(alignments: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid records partitioned by sample and invalid ones to a quarantine table with a reason.

    Both paths must not exist yet; earlier ingests are never replaced.
    """
    checked = validate_alignments(alignments)
    checked.where(F.col("reason").isNotNull()).drop("pos0", "is_primary").write.parquet(quarantine_path)
    (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .hint("rebalance", "sample_id")  # a few files per sample; large samples are split
        .write.partitionBy("sample_id")
        .parquet(valid_path)
    )
