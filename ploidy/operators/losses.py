"""Deletions of catalogue genes: records in a gene's bins against the rest of its chromosome arm."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ploidy.functions.exprs import strip_ws
from ploidy.functions.poisson import poisson_cdf
from ploidy.operators.focal import control_floor, gene_text, match_catalogue
from ploidy.operators.joins import broadcast_checked
from ploidy.session import ship_package

ALPHA = 0.02


def deletable_genes(control_profile: DataFrame, gene_catalog: DataFrame) -> DataFrame:
    """(``name``, ``bin_id``) of the control bins above the coverage floor that name a gene of clinical interest when lost."""
    lost = gene_catalog.where(F.contains("direction", F.lit("-"))).select(strip_ws("gene").alias("name")).distinct()
    texts = control_floor(control_profile).select("bin_id", gene_text("gene").alias("gene_text"))
    return match_catalogue(texts, "gene_text", gene_catalog, ["bin_id"]).join(F.broadcast(lost), "name").select("name", "bin_id").distinct()


def gene_loss_calls(
    counts: DataFrame, report: DataFrame, control_profile: DataFrame, gene_catalog: DataFrame, bin_gc: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Genes with fewer records than the rest of their chromosome arm leads to expect, for every sample of ``counts``.

    The expected number follows from the control's depth. Bins with a reported focal gain don't count
    as the rest. Within a sample, the share of false calls is held at ``alpha`` (Benjamini-Hochberg).
    A gene whose arm has no other control records has neither an expected number nor a call.
    """
    kept = control_floor(control_profile).select("bin_id", "chromosome", "start").join(control_profile.select("bin_id", "reads"), "bin_id")
    kept = broadcast_checked(kept.join(bin_gc.select("bin_id", "chrom_arm"), "bin_id"))
    gained = report.select("sample_id", "chromosome", "start", F.lit(True).alias("_gained"))
    depth = counts.select("sample_id", "bin_id", "bincount").join(kept, "bin_id").join(gained, ["sample_id", "chromosome", "start"], "left")
    rest = lambda c: F.sum(F.when(F.col("_gained").isNull(), F.col(c)).otherwise(0))
    arms = depth.groupBy("sample_id", "chrom_arm").agg(rest("bincount").alias("_arm_count"), rest("reads").alias("_arm_reads"))
    genes = depth.join(broadcast_checked(deletable_genes(control_profile, gene_catalog)), "bin_id").groupBy("sample_id", "name", "chrom_arm").agg(
        F.count(F.lit(1)).alias("n_bins"), F.sum("bincount").alias("observed"), F.sum("reads").alias("_reads"),
        rest("bincount").alias("_own_count"), rest("reads").alias("_own_reads"),
    )
    genes = genes.join(arms, ["sample_id", "chrom_arm"])
    other_reads = F.col("_arm_reads") - F.col("_own_reads")
    expected = F.when(other_reads > 0, (F.col("_arm_count") - F.col("_own_count")) * F.col("_reads") / other_reads)

    @F.pandas_udf("double")
    def tail(count: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series(poisson_cdf(count.to_numpy(), mean.fillna(0).to_numpy()))

    ship_package(counts.sparkSession)
    tested = genes.withColumn("expected", expected).withColumn("p_value", tail("observed", "expected"))
    tested = tested.withColumn("p_value", F.when(F.col("expected").isNotNull(), F.col("p_value")))
    sample = Window.partitionBy("sample_id")
    place = F.row_number().over(sample.orderBy(F.col("p_value").asc_nulls_last()))
    tested = tested.withColumn("_limit", place / F.count("p_value").over(sample) * alpha)
    largest = F.max(F.when(F.col("p_value") <= F.col("_limit"), F.col("p_value"))).over(sample)
    return tested.select(
        "sample_id", F.col("name").alias("gene"), "chrom_arm", "n_bins", "observed", "expected", "p_value",
        F.coalesce(F.col("p_value") <= largest, F.lit(False)).alias("is_lost"),
    )
