"""Jobs over the genome axis and alignment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.operators import alignments as al
from ploidy.operators import bins as bn
from ploidy.sources.tables import Tables, cut_lineage, fresh_work_path


def chrom_sizes_clean(spark: SparkSession, base: str) -> DataFrame:
    """One length per chromosome (later line wins) and whether each bin set covers it."""
    t = Tables(spark, base)
    return bn.chrom_sizes_with_bins(t.chrom_sizes, t.genome_bins)


def chrom_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Chromosome offsets on the absolute genome axis (names in byte order) and genome size."""
    return bn.chrom_offsets(Tables(spark, base).chrom_sizes)


def bin_abspos(spark: SparkSession, base: str) -> DataFrame:
    """Absolute plot position of every bin within its bin set."""
    return bn.bin_abspos(Tables(spark, base).genome_bins).select("bin_id", "bin_set", "bin_no", "abspos")


def asof_bin_assign(spark: SparkSession, base: str) -> DataFrame:
    """Each mapped record to the bin with the greatest absolute start not above it (5k set)."""
    t = Tables(spark, base)
    return bn.asof_bin_assign(t.alignments, t.chrom_sizes, t.genome_bins, "5k")


def range_bin_assign(spark: SparkSession, base: str) -> DataFrame:
    """Each mapped record to the 5k bin that contains its 0-based position, or null."""
    t = Tables(spark, base)
    return bn.range_bin_assign(t.alignments, t.genome_bins, "5k")


def unbinned_records(spark: SparkSession, base: str) -> DataFrame:
    """Per sample, mapped records that fall in no 5k bin."""
    return bn.unbinned_per_sample(range_bin_assign(spark, base))


def semi_binned_chroms(spark: SparkSession, base: str) -> DataFrame:
    """Alignment records on chromosomes that carry 5k bins."""
    t = Tables(spark, base)
    return bn.semi_binned_chroms(t.alignments, t.genome_bins, "5k").select("qname", "sample_id", "flag", "rname", "pos")


def bin_annotation_check(spark: SparkSession, base: str) -> DataFrame:
    """Bins with GC, arm, bad mark and control values; fails when annotations do not line up."""
    t = Tables(spark, base)
    annotated = bn.annotate_bins(t.genome_bins, t.bin_gc, t.bad_bins, t.control_profile)
    return bn.check_bin_annotations(annotated).drop("has_gc_row")


def anti_bad_bins(spark: SparkSession, base: str) -> DataFrame:
    """5k bins not listed as bad, numbered by their rank among kept bins."""
    t = Tables(spark, base)
    return bn.good_bins(t.genome_bins, t.bad_bins, "5k").select("bin_id", "bin_no", "chrom", "start", "good_row")


def chrom_borders(spark: SparkSession, base: str) -> DataFrame:
    """Genome plot axis: chromosome borders and label midpoints over kept 5k bins."""
    t = Tables(spark, base)
    return bn.chrom_borders(t.genome_bins, t.bad_bins, "5k")


def arm_order(spark: SparkSession, base: str) -> DataFrame:
    """Natural order of chromosome arms."""
    return bn.arm_order(Tables(spark, base).bin_gc)


def read_by_sample(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table partitioned by sample with the types of ``like``, so that an id such as 001 stays text."""
    return spark.read.schema(like.schema).parquet(path)


def coordinate_sort(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate-sorted alignment records with their rank inside the sample; writes the sorted export."""
    t = Tables(spark, base)
    ranked = al.coordinate_sorted(t.alignments)
    path = f"{fresh_work_path(spark, 'coordinate_sorted')}/export"
    al.write_sorted_export(ranked, path)
    return read_by_sample(spark, path, ranked).select("sample_id", "rname", "pos", "flag", "qname", "rank")


def filter_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Records with mapq >= 1 and alignment score >= 120."""
    return al.filter_alignments(Tables(spark, base).alignments)


def anti_duplex(spark: SparkSession, base: str) -> DataFrame:
    """Records whose read is not a duplex complement of the same sample."""
    t = Tables(spark, base)
    recs = t.alignments.select("qname", "sample_id", "flag", "rname", "pos", "mapq", "aln_score")
    return al.anti_duplex(recs, t.duplex_pairs)


def duplex_exclusion_ids(spark: SparkSession, base: str) -> DataFrame:
    """Complement read ids to exclude per run, with first slice and line count."""
    return al.excluded_pair_ids(Tables(spark, base).duplex_pairs)


def cnv_bin_counts(spark: SparkSession, base: str, bin_set: str = "5k") -> DataFrame:
    """Used records counted into every bin of a set, normalised by the sample's mean bin count."""
    t = Tables(spark, base)
    return al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, bin_set)


def cnv_bin_stats(spark: SparkSession, base: str, bin_set: str = "5k") -> DataFrame:
    """Per-sample totals, integer median bin count and coverage figures of a bin-count run."""
    t = Tables(spark, base)
    return al.cnv_bin_stats(t.alignments, t.duplex_pairs, t.genome_bins, bin_set)


def write_bin_count_run(spark: SparkSession, base: str, out: str, bin_sets: tuple[str, ...] = ("5k", "50k")) -> None:
    """Write a bin-count run: per bin set, every sample's count table and its stats row.

    Layout: ``out/counts/bin_set=<set>/sample_id=<id>/`` (one file per sample, bins in any
    order; ``bin_no`` orders them) and ``out/stats/bin_set=<set>/``, the stats carrying the
    records that fell in no bin. ``out`` must not exist. Each set's (sample x bin) grid is
    checkpointed first, so the alignment records are read once per set for both tables.
    """
    t = Tables(spark, base)
    for bin_set in bin_sets:
        grid = cut_lineage(al.bin_count_grid(t.alignments, t.duplex_pairs, t.genome_bins, bin_set))
        counts = al.counts_from_grid(grid, t.genome_bins, bin_set)
        counts.repartition("sample_id").write.partitionBy("sample_id").parquet(f"{out}/counts/bin_set={bin_set}")
        al.stats_from_grid(grid, t.genome_bins, bin_set).write.parquet(f"{out}/stats/bin_set={bin_set}")


def mapping_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sample: records by kind and records passing the score and quality filter."""
    return al.mapping_summary(Tables(spark, base).alignments)


def ingest_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Validate alignment records, quarantine invalid ones, write the rest partitioned by sample."""
    t = Tables(spark, base)
    run = fresh_work_path(spark, "ingest")
    al.ingest_alignments(t.alignments, f"{run}/valid", f"{run}/quarantine")
    cols = ["qname", "sample_id", "time_slice", "flag", "rname", "pos", "mapq", "cigar", "aln_score", "pos0", "is_primary"]
    return read_by_sample(spark, f"{run}/valid", al.validate_alignments(t.alignments).drop("reason")).select(*cols)


def merge_cohort_counts(counts: DataFrame, table: str) -> None:
    """Upsert per-sample bin counts into a cohort table keyed (sample_id, bin_set, bin_id).

    The table is partitioned by sample; dynamic partition overwrite replaces exactly the
    samples present in ``counts`` and leaves every other sample's rows untouched, so
    re-merging a sample is idempotent and merge order does not matter.
    """
    (
        counts.select("sample_id", "bin_set", "bin_id", "bincount", "ratio")
        .hint("rebalance", "sample_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sample_id")
        .parquet(table)
    )


def cohort_bin_counts_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Both bin sets' counts of every sample merged into one cohort table; returns the table."""
    t = Tables(spark, base)
    stacked = al.bin_counts_of_sets(t.alignments, t.duplex_pairs, t.genome_bins, ("5k", "50k"))
    table = table or fresh_work_path(spark, "cohort_bin_counts")
    merge_cohort_counts(stacked, table)
    return read_by_sample(spark, table, stacked).select("sample_id", "bin_set", "bin_id", "bincount", "ratio")
