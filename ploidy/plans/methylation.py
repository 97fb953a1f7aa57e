"""Methylation jobs over the base-modification calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ploidy.operators import methylation as me
from ploidy.sources.tables import Tables, cut_lineage, fresh_work_path


def repair_join(spark: SparkSession, base: str) -> DataFrame:
    """Modification calls carried onto the usable aligned records of the same read."""
    t = Tables(spark, base)
    return me.repair_join(t.mod_calls, t.alignments)


def collapse_mods(spark: SparkSession, base: str) -> DataFrame:
    """5hmC folded into 5mC per read and site."""
    return me.collapse_mods(Tables(spark, base).mod_calls)


def mod_site_count_approx(spark: SparkSession, base: str) -> DataFrame:
    """Calls and approximate distinct sites per sample and build."""
    return me.mod_site_count_approx(Tables(spark, base).mod_calls)


def site_methylation_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Methylation frequency per sample and reference site."""
    return me.site_methylation_frequency(Tables(spark, base).mod_calls)


def methylation_probe_states(spark: SparkSession, base: str) -> DataFrame:
    """One methylation state per sample, build and array probe."""
    t = Tables(spark, base)
    return me.probe_states(me.collapse_mods(me.calls_near_probes(t.mod_calls, t.probes)), t.probes)


def probe_coverage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sample and build: probes covered, coverage share, calls per probe, share methylated."""
    t = Tables(spark, base)
    return me.probe_coverage(methylation_probe_states(spark, base), t.probes, t.mod_calls)


def write_probe_states(spark: SparkSession, base: str, out: str) -> None:
    """Write the probe state table per sample and build under ``out`` (which must not exist).

    A (sample, build) holds at most one row per array probe, so one file per pair is small.
    """
    states = methylation_probe_states(spark, base)
    states.repartition("sample_id", "ref_build").write.partitionBy("sample_id", "ref_build").parquet(out)


def methylation_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """For every sample the samples with the most alike methylation, to group tumours without a trained classifier."""
    return me.methylation_neighbours(methylation_probe_states(spark, base), Tables(spark, base).probes)


def methylation_classify(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-centroid class per sample and build from probe states.

    The classes are the cohort's own run labels (control or tumour runs); centroids are
    trained on all labelled runs and each sample is scored leave-one-out, so its own
    states never vote for its class.
    """
    t = Tables(spark, base)
    # one row per sample and probe, read twice (training and scoring): materialised once so
    # the call table is aggregated a single time
    states = cut_lineage(methylation_probe_states(spark, base))
    labels = t.sample_runs.select(
        "sample_id", F.when(F.col("is_control"), F.lit("control")).otherwise(F.lit("tumour")).alias("label")
    )
    centroids = me.train_centroids(states, labels)
    return me.classify(states, centroids, own_labels=labels)


def classifier_training_table(spark: SparkSession, base: str, out: str | None = None, top: int = 100_000) -> DataFrame:
    """States of the ``top`` probes of each build that tell most samples apart, to train a classifier on.

    The table is written by build under ``out``, which must not exist yet, and read back.
    """
    out = out or f"{fresh_work_path(spark, 'classifier_training')}/table"
    states = cut_lineage(methylation_probe_states(spark, base))
    me.telling_states(states, top).repartition("ref_build", "probe_id").write.partitionBy("ref_build").parquet(out)
    columns = ["sample_id", "ref_build", "probe_id", "probe_rank", "n_samples", "n_split", "methylated"]
    schema = "sample_id string, probe_id string, probe_rank int, n_samples long, n_split long, methylated boolean, ref_build string"
    return spark.read.schema(schema).parquet(out).select(columns)
