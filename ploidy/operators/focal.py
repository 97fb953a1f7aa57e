"""Focal amplification calling against a control profile (50k bins).

Chain: control floor -> ratio to the half-rounded control -> z-score per chromosome ->
hits above a threshold -> runs of consecutive kept bins -> chromosome veto by touching
hits -> report with catalogue genes flagged. Everything is native DataFrame work; windows
are partitioned by (sample, chromosome), so a window group never holds more than one
chromosome's bins of one sample, however large the cohort.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ploidy.functions.exprs import AUTOSOMES, NON_WORD_CLASS, WORD_CLASS, half_round, strip_ws
from ploidy.operators.alignments import sample_bin_grid
from ploidy.operators.bins import assign_bins, bins_of_set
from ploidy.operators.joins import broadcast_checked, memo_scalar

FLOOR_QUANTILE = 0.002  # the 0.2th percentile
FOCAL_THRESHOLD = 5.0
MIN_RUN = 2
FLANK_BEFORE = 10
FLANK_AFTER = 9


def half_round_control(control_profile: DataFrame) -> DataFrame:
    return control_profile.select("bin_id", "proportion", half_round("proportion").alias("proportion_half"))


def autosomal_control(control_profile: DataFrame) -> DataFrame:
    return control_profile.where(F.col("chromosome").isin(AUTOSOMES))


def floor_value(control_profile: DataFrame, quantile: float = FLOOR_QUANTILE) -> float | None:
    """c5: half-rounded ``quantile`` (linear interpolation) of the half-rounded autosomal proportions."""
    ctl = autosomal_control(control_profile).where(F.col("proportion").isNotNull())
    row = memo_scalar(
        ctl,
        f"floor:{quantile}",
        lambda d: d.agg(F.percentile(half_round("proportion"), F.lit(quantile)).alias("p")).select(half_round("p").alias("c5")).first(),
    )
    return row["c5"]


def control_floor(control_profile: DataFrame, quantile: float = FLOOR_QUANTILE) -> DataFrame:
    """Autosomal control bins whose half-rounded proportion exceeds the floor c5 (strict)."""
    c5 = floor_value(control_profile, quantile)
    ctl = autosomal_control(control_profile).where(F.col("proportion").isNotNull())
    return (
        ctl.withColumn("proportion_half", half_round("proportion"))
        .where(F.col("proportion_half") > F.lit(c5))
        .select("bin_id", "chromosome", "start", "stop", "proportion_half", "gene", F.lit(c5).cast("double").alias("c5"))
    )


def catalogue_names(gene_catalog: DataFrame) -> DataFrame:
    """Distinct catalogue gene names, white space trimmed, empty names dropped."""
    return (
        gene_catalog.select(strip_ws("gene").alias("name"))
        .where(F.col("name") != "")
        .distinct()
        .withColumn("_n_words", F.size(F.split(F.col("name"), f"{NON_WORD_CLASS}+")))
    )


def gene_text(c: str = "gene"):
    """Gene text with brackets removed, empty when missing."""
    return F.coalesce(F.translate(F.col(c), "[]", ""), F.lit(""))


def _word_windows(text_col: str, max_words: int):
    """Every substring of ``text_col`` that starts and ends on whole-word borders and spans
    1..max_words words (with the separators between them kept verbatim).

    A catalogue name that starts and ends with a word character occurs as a whole word
    exactly when it equals one of these substrings, so matching becomes an equi-join
    against the catalogue instead of one regular expression per name.
    """
    arrays = []
    for k in range(1, max_words + 1):
        body = f"{WORD_CLASS}+" + (f"(?:{NON_WORD_CLASS}+{WORD_CLASS}+){{{k - 1}}}" if k > 1 else "")
        pattern = f"(?<!{WORD_CLASS})(?=({body})(?!{WORD_CLASS}))"
        arrays.append(F.regexp_extract_all(F.col(text_col), F.lit(pattern), 1))
    return F.array_distinct(F.flatten(F.array(*arrays))) if len(arrays) > 1 else F.array_distinct(arrays[0])


def match_catalogue(df: DataFrame, text_col: str, gene_catalog: DataFrame, key_cols: list[str]) -> DataFrame:
    """(key_cols..., name) for every catalogue name occurring in ``text_col`` as a whole word."""
    names = catalogue_names(gene_catalog)
    max_words = memo_scalar(names, "max_words", lambda d: d.agg(F.max("_n_words")).first()[0]) or 1
    words = df.select(*key_cols, F.explode(_word_windows(text_col, int(max_words))).alias("name"))
    found = words.join(broadcast_checked(names.select("name")), "name").select(*key_cols, "name")
    # Names such as HLA-A* are no run of whole words. The catalogue has few; each text is tried for all of them.
    plain = f"^{WORD_CLASS}(.*{WORD_CLASS})?$"
    others = memo_scalar(names, "others", lambda d: [r["name"] for r in d.where(~F.col("name").rlike(plain)).select("name").collect()])
    if not others:
        return found
    bounded = [F.when(F.col(text_col).rlike(f"(?<!{WORD_CLASS}){re.escape(n)}(?!{WORD_CLASS})"), F.lit(n)) for n in others]
    hits = df.select(*key_cols, F.explode(F.array_compact(F.array(*bounded))).alias("name"))
    return found.unionByName(hits)


def flag_genes(control_profile: DataFrame, gene_catalog: DataFrame) -> DataFrame:
    """Per control bin: bracket-free gene text, whether it names a catalogue gene, and its label."""
    base = control_profile.select("bin_id", gene_text("gene").alias("gene_text"))
    hits = match_catalogue(base, "gene_text", gene_catalog, ["bin_id"]).select("bin_id").distinct()
    flagged = base.join(hits.withColumn("is_important", F.lit(True)), "bin_id", "left").withColumn(
        "is_important", F.coalesce("is_important", F.lit(False))
    )
    return flagged.select(
        "bin_id",
        "gene_text",
        "is_important",
        F.when(F.col("is_important"), F.lit("Important")).otherwise(F.col("gene_text")).alias("label"),
    )


def lost_important_bins(control_profile: DataFrame, gene_catalog: DataFrame) -> DataFrame:
    """Important autosomal control bins that the coverage floor removes (null proportion included)."""
    kept = control_floor(control_profile).select("bin_id")
    flagged = flag_genes(control_profile, gene_catalog).where("is_important").select("bin_id", "gene_text")
    return (
        autosomal_control(control_profile)
        .join(flagged, "bin_id")
        .join(kept, "bin_id", "left_anti")
        .select("bin_id", "chromosome", "start", "stop", "gene_text")
    )


def control_ratio(sample_counts_50k: DataFrame, control_profile: DataFrame) -> DataFrame:
    """Sample ratio over the half-rounded control proportion on bins kept by the floor."""
    kept = control_floor(control_profile)
    return sample_counts_50k.select("sample_id", "bin_id", F.col("ratio").alias("_sample_ratio")).join(
        broadcast_checked(kept), "bin_id"
    ).select(
        "sample_id",
        "bin_id",
        "chromosome",
        "start",
        "stop",
        "gene",
        "proportion_half",
        F.try_divide(F.col("_sample_ratio"), F.col("proportion_half")).alias("ratio"),
    )


def _zscore(value: str, part: list[str]):
    w = Window.partitionBy(*part)
    sd = F.stddev_pop(value).over(w)
    return F.when(sd != 0, (F.col(value) - F.avg(value).over(w)) / sd)


def chrom_zscore(ratios: DataFrame, control_profile: DataFrame) -> DataFrame:
    """z of each sample's ratio within (sample, chromosome) and of the control proportion per chromosome."""
    kept = control_floor(control_profile)
    control_z = kept.select("bin_id", _zscore("proportion_half", ["chromosome"]).alias("control_z"))
    z = ratios.withColumn("zval", _zscore("ratio", ["sample_id", "chromosome"]))
    return z.join(broadcast_checked(control_z), "bin_id", "left")


def number_kept_bins(ratios: DataFrame) -> DataFrame:
    w = Window.partitionBy("sample_id", "chromosome").orderBy("start")
    return ratios.withColumn("idx", F.row_number().over(w))


def focal_runs(numbered: DataFrame, threshold: float = FOCAL_THRESHOLD, min_run: int = MIN_RUN) -> DataFrame:
    """Hits (ratio > threshold) in runs of at least ``min_run`` consecutive kept-bin numbers.

    Runs are islands of consecutive ``idx``: ``idx - row_number()`` over the hits is
    constant inside a run.
    """
    hits = numbered.where(F.col("ratio") > threshold)
    part = Window.partitionBy("sample_id", "chromosome")
    hits = hits.withColumn("_island", F.col("idx") - F.row_number().over(part.orderBy("idx")))
    isl = Window.partitionBy("sample_id", "chromosome", "_island")
    hits = hits.withColumn("run_start_idx", F.min("idx").over(isl)).withColumn("run_len", F.count(F.lit(1)).over(isl).cast("int"))
    return hits.where(F.col("run_len") >= min_run).drop("_island")


def adjacency_veto(runs: DataFrame) -> DataFrame:
    """Per (sample, chromosome) with hits: hit count and whether two hits touch (start = stop of the one before)."""
    before = F.lag("stop").over(Window.partitionBy("sample_id", "chromosome").orderBy("start", "stop"))
    touching = runs.withColumn("_touches", F.coalesce(before == F.col("start"), F.lit(False)))
    return touching.groupBy("sample_id", "chromosome").agg(F.count(F.lit(1)).alias("n_hits"), F.max("_touches").alias("kept"))


def focal_flanks(
    numbered: DataFrame,
    runs: DataFrame,
    flagged: DataFrame,
    threshold: float = FOCAL_THRESHOLD,
    before: int = FLANK_BEFORE,
    after: int = FLANK_AFTER,
) -> DataFrame:
    """Plot rows: kept bins from ``before`` ahead of the first hit to ``after`` past the last."""
    span = runs.groupBy("sample_id", "chromosome").agg(F.min("idx").alias("_lo"), F.max("idx").alias("_hi"))
    rows = numbered.join(span, ["sample_id", "chromosome"]).where(
        (F.col("idx") >= F.greatest(F.col("_lo") - before, F.lit(1))) & (F.col("idx") <= F.col("_hi") + after)
    )
    hit_ids = runs.select("sample_id", "bin_id", F.lit(True).alias("is_hit"))
    return (
        rows.join(hit_ids, ["sample_id", "bin_id"], "left")
        .join(broadcast_checked(flagged.select("bin_id", "is_important")), "bin_id", "left")
        .select(
            "sample_id",
            "chromosome",
            "bin_id",
            "idx",
            "ratio",
            F.coalesce("is_hit", F.lit(False)).alias("is_hit"),
            (F.coalesce("is_important", F.lit(False)) & (F.col("ratio") > threshold)).alias("is_label"),
        )
    )


def focal_report(
    sample_counts_50k: DataFrame,
    control_profile: DataFrame,
    gene_catalog: DataFrame,
    threshold: float = FOCAL_THRESHOLD,
    min_run: int = MIN_RUN,
) -> DataFrame:
    """Reported focal gains per sample: vetoed runs with rounded ratio/z and flagged genes."""
    ratios = control_ratio(sample_counts_50k, control_profile)
    z = ratios.withColumn("zval", _zscore("ratio", ["sample_id", "chromosome"]))
    runs = focal_runs(number_kept_bins(z), threshold, min_run)
    veto = adjacency_veto(runs).where("kept").select("sample_id", "chromosome")
    kept = runs.join(veto, ["sample_id", "chromosome"], "left_semi")
    flagged = flag_genes(control_profile, gene_catalog).select("bin_id", "is_important")
    return kept.join(broadcast_checked(flagged), "bin_id", "left").select(
        "sample_id",
        "chromosome",
        "start",
        "stop",
        F.bround("ratio", 2).alias("ratio"),
        F.bround("zval", 2).alias("zval"),
        gene_text("gene").alias("gene"),
        F.coalesce("is_important", F.lit(False)).alias("is_important"),
    )


def report_counts(report: DataFrame, samples: DataFrame) -> DataFrame:
    """Reported rows per sample of ``samples`` (0 for a sample without a focal gain)."""
    counted = report.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_reported"))
    return samples.select("sample_id").distinct().join(counted, "sample_id", "left").select(
        "sample_id", F.coalesce("n_reported", F.lit(0)).cast("bigint").alias("n_reported")
    )


def cohort_recurrent_gains(report: DataFrame, gene_catalog: DataFrame) -> DataFrame:
    """Per catalogue gene: samples with a reported gain naming it, and such report rows."""
    keyed = report.select("sample_id", "chromosome", "start", "gene")
    named = match_catalogue(keyed, "gene", gene_catalog, ["sample_id", "chromosome", "start"])
    agg = named.groupBy("name").agg(
        F.countDistinct("sample_id").alias("n_samples"), F.count(F.lit(1)).alias("n_bins")
    )
    names = catalogue_names(gene_catalog).select("name")
    return names.join(agg, "name", "left").select(
        F.col("name").alias("gene"),
        F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
        F.coalesce("n_bins", F.lit(0)).cast("bigint").alias("n_bins"),
    )


def build_control_profile(used: DataFrame, genome_bins: DataFrame, control_profile: DataFrame, bin_set: str = "50k") -> DataFrame:
    """A control profile from the pooled used records of control samples; genes as in ``control_profile``.

    Without a single record in a bin every proportion is null.
    """
    counts = assign_bins(used, genome_bins, bin_set, how="inner").groupBy("bin_id").agg(F.count(F.lit(1)).cast("double").alias("reads"))
    bins = bins_of_set(genome_bins, bin_set).select("bin_id", F.col("chrom").alias("chromosome"), "start", F.col("end").alias("stop"))
    full = bins.join(counts, "bin_id", "left").join(control_profile.select("bin_id", "gene"), "bin_id", "left").fillna(0.0, "reads")
    mean = F.avg("reads").over(Window.partitionBy())  # a bin set has the same size for any number of records
    return full.select("bin_id", "chromosome", "start", "stop", "reads", F.when(mean > 0, F.col("reads") / mean).alias("proportion"), "gene")


def gene_copy_table(counts: DataFrame, control_profile: DataFrame, gene_catalog: DataFrame) -> DataFrame:
    """Depth against the control over the bins of every catalogue gene, for every sample of ``counts``."""
    genes = catalogue_names(gene_catalog).select("name").join(
        gene_catalog.groupBy(strip_ws("gene").alias("name")).agg(F.sort_array(F.collect_set("direction")).alias("directions")), "name"
    )
    texts = control_profile.select("bin_id", gene_text("gene").alias("gene_text"))
    members = match_catalogue(texts, "gene_text", gene_catalog, ["bin_id"]).distinct()
    lost = autosomal_control(control_profile).join(control_floor(control_profile).select("bin_id"), "bin_id", "left_anti")
    lost = lost.join(members, "bin_id").groupBy("name").agg(F.count(F.lit(1)).alias("n_lost"))
    depth = control_ratio(counts, control_profile).join(broadcast_checked(members), "bin_id").groupBy("sample_id", "name").agg(
        F.count(F.lit(1)).alias("n_bins"), F.median("ratio").alias("median_ratio"), F.min("ratio").alias("min_ratio"), F.max("ratio").alias("max_ratio")
    )
    grid = sample_bin_grid(counts.select("sample_id").distinct(), genes.join(lost, "name", "left"), order="name")
    return grid.join(depth, ["sample_id", "name"], "left").fillna(0, ["n_bins", "n_lost"]).select(
        "sample_id", F.col("name").alias("gene"), "directions", "n_bins", "n_lost", "median_ratio", "min_ratio", "max_ratio"
    )


def gain_slices(reports: DataFrame, slices: DataFrame) -> DataFrame:
    """For every gain in a sample's last report, the slice that first showed it and the one since which it stayed.

    ``reports`` holds the report after each slice, with a struct of sample and slice as ``sample_id``.
    """
    run = Window.partitionBy("sample_id")
    numbered = slices.withColumn("_left", F.row_number().over(run.orderBy(F.col("time_slice").desc())) - 1).withColumn(
        "total_slices", F.count(F.lit(1)).over(run).cast("int")
    )
    gain = ["sample_id", "chromosome", "start"]
    seen = reports.select("sample_id.*", "chromosome", "start", "gene", "is_important").join(numbered, ["sample_id", "time_slice"])
    # Counted from the end, a gain stayed as long as no slice is missing.
    later = F.row_number().over(Window.partitionBy(*gain).orderBy("_left")) - 1
    return (
        seen.withColumn("_stayed", later == F.col("_left"))
        .groupBy(*gain, "total_slices")
        .agg(
            F.min_by("gene", "_left").alias("gene"),
            F.min_by("is_important", "_left").alias("is_important"),
            F.min("time_slice").alias("first_slice"),
            F.min(F.when(F.col("_stayed"), F.col("time_slice"))).alias("stable_slice"),
        )
        .where(F.col("stable_slice").isNotNull())
        .select(*gain, "gene", "is_important", "first_slice", "stable_slice", "total_slices")
    )
