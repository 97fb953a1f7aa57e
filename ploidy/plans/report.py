"""The report line of a sample, drawn from the copy-number, focal and methylation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.operators import alignments as al
from ploidy.operators import bins as bn
from ploidy.operators import copynumber as cn
from ploidy.operators import focal as fc
from ploidy.operators.joins import exact_median
from ploidy.operators.losses import gene_loss_calls
from ploidy.plans import copynumber, methylation
from ploidy.plans.genome import read_by_sample
from ploidy.sources.tables import Tables, cut_lineage, fresh_work_path

FOCAL_BIN_SET = "50k"
LISTS = ("gained_arms", "lost_arms", "amplified_genes", "deleted_genes", "neighbours")


def case_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One line per run with what a tumour board asks for.

    Depth, gained and lost chromosome arms in natural order, amplified and deleted catalogue genes, and
    the samples most alike in methylation. A list without entries is empty. The lines are written by
    sample under ``out``, which must not exist yet, and read back. The alignments are counted once
    for both bin sets.
    """
    t = Tables(spark, base)
    counts = cut_lineage(al.bin_counts_of_sets(t.alignments, t.duplex_pairs, t.genome_bins, (cn.CNV_BIN_SET, FOCAL_BIN_SET)))
    coarse, fine = (counts.where(F.col("bin_set") == s).drop("bin_set") for s in (cn.CNV_BIN_SET, FOCAL_BIN_SET))
    depth = coarse.groupBy("sample_id").agg(F.sum("bincount").alias("total_reads"))
    depth = depth.join(exact_median(coarse, ["sample_id"], "bincount", "median_bincount"), "sample_id")

    calls = copynumber.arm_calls_from(coarse, t).join(F.broadcast(bn.arm_order(t.bin_gc).select("chrom_arm", "arm_order")), "chrom_arm")
    in_order = lambda call: F.transform(F.sort_array(F.collect_list(F.when(F.col("call") == call, F.struct("arm_order", "chrom_arm")))), lambda a: a["chrom_arm"])
    arms = calls.groupBy("sample_id").agg(in_order("gain").alias("gained_arms"), in_order("loss").alias("lost_arms"))

    report = cut_lineage(fc.focal_report(fine, t.control_profile, t.gene_catalog))
    named = fc.match_catalogue(report.select("sample_id", "gene"), "gene", t.gene_catalog, ["sample_id"])
    lost = gene_loss_calls(fine, report, t.control_profile, t.gene_catalog, t.bin_gc).where("is_lost")
    alike = methylation.methylation_neighbours(spark, base).where(F.col("rank") == 1)

    rows = t.sample_runs.select("sample_id").join(depth, "sample_id", "left").join(arms, "sample_id", "left")
    for found, column, name in ((named, "name", "amplified_genes"), (lost, "gene", "deleted_genes"), (alike, "neighbour_id", "neighbours")):
        rows = rows.join(found.groupBy("sample_id").agg(F.sort_array(F.collect_set(column)).alias(name)), "sample_id", "left")
    filled: list[Column] = [F.coalesce(c, F.expr("cast(array() as array<string>)")).alias(c) for c in LISTS]
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    rows = rows.select("sample_id", number("total_reads"), number("median_bincount"), *filled)
    out = out or f"{fresh_work_path(spark, 'case_report')}/report"
    rows.hint("rebalance", "sample_id").write.partitionBy("sample_id").parquet(out)
    return read_by_sample(spark, out, rows).select(rows.columns)
