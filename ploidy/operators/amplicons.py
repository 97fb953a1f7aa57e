"""Amplified regions that single reads join, a sign that they lie on one rearranged piece of DNA."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ploidy.functions.exprs import chrom_number
from ploidy.operators.bins import assign_bins
from ploidy.operators.joins import broadcast_checked
from ploidy.session import ship_package

MIN_READS = 2


def amplified_regions(report: DataFrame) -> DataFrame:
    """Reported bins of a sample joined to regions where one ends at the start of the next.

    One row per bin; ``region`` numbers a sample's regions by chromosome number and start.
    """
    along = Window.partitionBy("sample_id").orderBy(F.col("_no").asc_nulls_last(), "chromosome", "start")
    new = (F.lag("chromosome").over(along) != F.col("chromosome")) | (F.lag("stop").over(along) != F.col("start"))
    rows = report.select("sample_id", "chromosome", "start", "stop", chrom_number("chromosome").alias("_no"))
    rows = rows.withColumn("_new", F.coalesce(new, F.lit(True)).cast("int"))
    return rows.withColumn("region", F.sum("_new").over(along).cast("int")).drop("_no", "_new")


def amplicon_groups(used: DataFrame, report: DataFrame, genome_bins: DataFrame, bin_set: str = "50k", min_reads: int = MIN_READS) -> DataFrame:
    """Amplified regions of every sample and the ``amplicon`` they belong to.

    Two regions are linked when at least ``min_reads`` reads have a record in both; regions that are
    linked, also through others, share an amplicon. Reads are first reduced to the set of regions
    they touch and counted by set, so what is compared grows with the regions, not with the reads.
    """
    bins = amplified_regions(report)
    regions = bins.groupBy("sample_id", "region").agg(
        F.first("chromosome").alias("chromosome"), F.min("start").alias("start"), F.max("stop").alias("stop"), F.count(F.lit(1)).alias("n_bins")
    )
    places = genome_bins.where(F.col("bin_set") == bin_set).select("bin_id", F.col("chrom").alias("chromosome"), "start")
    marked = bins.join(broadcast_checked(places), ["chromosome", "start"]).select("sample_id", "bin_id", "region")
    records = assign_bins(used.select("sample_id", "qname", "rname", "pos0"), genome_bins, bin_set, how="inner")
    touched = records.join(broadcast_checked(marked, grows=True), ["sample_id", "bin_id"]).groupBy("sample_id", "qname").agg(F.sort_array(F.collect_set("region")).alias("_set"))
    sets = touched.where(F.size("_set") > 1).groupBy("sample_id", "_set").agg(F.count(F.lit(1)).alias("_reads"))
    joined = sets.withColumn("region", F.explode("_set")).groupBy("sample_id", "region").agg(F.sum("_reads").alias("link_reads"))
    pairs = sets.withColumn("region", F.explode("_set")).withColumn("other", F.explode("_set")).where("region < other")
    links = pairs.groupBy("sample_id", "region", "other").agg(F.sum("_reads").alias("_n")).where(F.col("_n") >= min_reads)

    def group(found: pd.DataFrame) -> pd.DataFrame:
        """First region of every linked region's group; a sample has at most as many regions as bins."""
        first: dict[int, int] = {}

        def root(r: int) -> int:
            while first.setdefault(r, r) != r:
                first[r] = first[first[r]]
                r = first[r]
            return r

        for a, b in zip(found["region"], found["other"]):
            low, high = sorted((root(a), root(b)))
            first[high] = low
        return pd.DataFrame({"sample_id": found["sample_id"].iloc[0], "region": list(first), "_first": [root(r) for r in list(first)]})

    ship_package(report.sparkSession)
    groups = links.select("sample_id", "region", "other").groupBy("sample_id").applyInPandas(group, "sample_id string, region int, _first int")
    rows = regions.join(joined, ["sample_id", "region"], "left").join(groups, ["sample_id", "region"], "left")
    rows = rows.withColumn("_first", F.coalesce("_first", "region"))
    return rows.select(
        "sample_id", "chromosome", "start", "stop", "n_bins", F.coalesce("link_reads", F.lit(0)).cast("bigint").alias("link_reads"),
        F.dense_rank().over(Window.partitionBy("sample_id").orderBy("_first")).alias("amplicon"),
    )
