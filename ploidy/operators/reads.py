"""Runs and basecalled reads: run checks, time slices, snapshots, read filters and yield.

Read listings repeat rows (a read listed again); a read is identified by ``read_id`` and
its copies are identical, so filters run before the de-duplication shuffle. The run
table is small (one row per run) and joins by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ploidy.functions.exprs import elapsed_seconds, is_mapped, slice_seconds, strip_ws
from ploidy.operators.joins import broadcast_checked, exact_median

MAX_LEN = 15000
MIN_Q = 10.0
MAX_GAP_S = 5.0
# Window groups of the pair search: one channel's reads within one hour.
PAIR_BUCKET_S = 3600
MAX_LEN_DIFF = 0.1

_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_PAIR = rf"^({_NUMBER}),({_NUMBER})$"

# Methylation targets and the reference build each one needs.
TARGET_BUILDS = {"SturgeonT2T": "t2t", "Sturgeon38": "hg38", "RapidCNS": "hg38"}


def validate_run_configs(sample_runs: DataFrame) -> DataFrame:
    """Per run: ok / first failing reason, slice length, minute window and reference builds."""
    tp = strip_ws("timepoints")
    a = F.regexp_extract(tp, _PAIR, 1)
    b = F.regexp_extract(tp, _PAIR, 2)
    is_pair = tp.rlike(_PAIR) & (a.cast("double") < b.cast("double"))
    valid_tp = (tp == "all") | is_pair
    reason = (
        F.when(F.col("n_slices") < 1, F.lit("n_slices"))
        .when(F.col("precalled") & (F.col("n_slices") > 1), F.lit("precalled"))
        .when(~valid_tp, F.lit("timepoints"))
    )
    mapping = F.create_map(*[x for k, v in TARGET_BUILDS.items() for x in (F.lit(k), F.lit(v))])
    items = F.transform(F.split(F.coalesce(F.col("meth_targets"), F.lit("")), ","), lambda s: strip_ws(s))
    builds = F.array_sort(F.array_distinct(F.filter(F.transform(items, lambda s: F.try_element_at(mapping, s)), lambda s: s.isNotNull())))
    return sample_runs.select(
        "sample_id",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        slice_seconds("runtime_hours", "n_slices").alias("slice_s"),
        F.when(is_pair, a.cast("double")).alias("window_start_min"),
        F.when(is_pair, b.cast("double")).alias("window_end_min"),
        builds.alias("builds"),
    )


def rejected_runs(sample_runs: DataFrame) -> DataFrame:
    return validate_run_configs(sample_runs).where(~F.col("ok")).select("sample_id", "reason")


def require_valid_runs(sample_runs: DataFrame) -> None:
    """Raise ``ValueError`` naming every run whose parameters fail the checks.

    Meant to run before a pipeline processes a batch of runs: a window that is neither
    ``all`` nor an ascending pair, a pre-called run split into slices, or no slices at all
    would otherwise give empty or multiplied results instead of an error.
    """
    bad = rejected_runs(sample_runs)
    n_bad = bad.count()
    if n_bad:
        # the message names the first few runs; the full list is rejected_runs()
        listed = ", ".join(f"{r.sample_id} ({r.reason})" for r in bad.orderBy("sample_id").take(20))
        raise ValueError(f"{n_bad} runs with unusable parameters: {listed}")


def distinct_reads(seq_reads: DataFrame) -> DataFrame:
    """One row per read.

    Copies of a listing row share read and sample, so de-duplicating on (sample_id, read_id)
    is the same as on read_id, and its partitioning serves the later joins and aggregations
    keyed by sample and read without another shuffle.
    """
    return seq_reads.dropDuplicates(["sample_id", "read_id"])


def read_quality_length(seq_reads: DataFrame, max_len: int = MAX_LEN, min_q: float = MIN_Q) -> DataFrame:
    """Reads with length <= max_len and mean quality >= min_q (nulls fail), one row per read."""
    kept = seq_reads.where((F.col("read_length") <= max_len) & (F.col("mean_qscore") >= min_q))
    return distinct_reads(kept).select("read_id", "sample_id", "channel", "start_time", "read_length", "mean_qscore")


def _runs(sample_runs: DataFrame, *cols: str) -> DataFrame:
    return broadcast_checked(sample_runs.select("sample_id", *cols))


def time_range_reads(seq_reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    """Reads inside the run's minute window ('all' keeps every read, an invalid window none)."""
    runs = validate_run_configs(sample_runs).join(sample_runs.select("sample_id", "run_start", "timepoints"), "sample_id")
    runs = runs.select(
        "sample_id",
        "run_start",
        (strip_ws("timepoints") == "all").alias("_all"),
        "window_start_min",
        "window_end_min",
    )
    reads = seq_reads.select("read_id", "sample_id", "start_time").join(broadcast_checked(runs), "sample_id")
    reads = reads.withColumn("elapsed_min", (F.unix_micros("start_time") - F.unix_micros("run_start")) / F.lit(60_000_000.0))
    keep = F.col("_all") | (
        (F.col("elapsed_min") >= F.col("window_start_min")) & (F.col("elapsed_min") < F.col("window_end_min"))
    )
    return distinct_reads(reads.where(keep)).select("read_id", "sample_id", "start_time", "elapsed_min")


def with_slices(reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    """Adds ``slice`` and ``slice_end`` from the run's start and equal slices; drops reads
    before the run start, after its last slice, of unknown runs or runs without slices."""
    runs = _runs(sample_runs, "run_start", "n_slices", slice_seconds("runtime_hours", "n_slices").alias("slice_s"))
    j = reads.join(runs, "sample_id").where(F.col("slice_s").isNotNull() & (F.col("slice_s") > 0))
    el = elapsed_seconds("start_time", "run_start")
    j = j.withColumn("_el", el).withColumn("slice", (F.floor(F.col("_el") / F.col("slice_s")) + 1).cast("int"))
    j = j.where((F.col("_el") >= 0) & (F.col("slice") <= F.col("n_slices")))
    end_micros = F.unix_micros("run_start") + F.col("slice").cast("bigint") * F.col("slice_s") * F.lit(1_000_000)
    return j.withColumn("slice_end", F.timestamp_micros(end_micros)).drop("_el", "run_start", "n_slices", "slice_s")


def slice_schedule(seq_reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    reads = seq_reads.select("read_id", "sample_id", "start_time")
    return distinct_reads(with_slices(reads, sample_runs)).select("read_id", "sample_id", "slice", "slice_end")


def _first_listing(seq_reads: DataFrame) -> DataFrame:
    return seq_reads.groupBy("sample_id", "read_id").agg(
        F.min("listed_at").alias("first_listed"),
        F.first("read_length", ignorenulls=True).alias("read_length"),
        F.min("start_time").alias("start_time"),
    )


def incremental_read_ids(seq_reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    """Per run snapshot k (taken at run_start + k * slice_s): ids first present in it."""
    runs = sample_runs.select(
        "sample_id", "run_start", "n_slices", slice_seconds("runtime_hours", "n_slices").alias("slice_s")
    ).where(F.col("slice_s").isNotNull() & (F.col("slice_s") > 0))
    first = _first_listing(seq_reads).join(broadcast_checked(runs), "sample_id")
    k = F.floor(elapsed_seconds("first_listed", "run_start") / F.col("slice_s")) + 1
    first = first.withColumn("snapshot", F.greatest(k, F.lit(1)).cast("int")).where(F.col("snapshot") <= F.col("n_slices"))
    new = first.groupBy("sample_id", "snapshot").agg(
        F.count(F.lit(1)).alias("new_ids"), F.sum("read_length").alias("listed_bases")
    )
    grid = runs.select("sample_id", F.explode(F.sequence(F.lit(1), F.col("n_slices"))).alias("snapshot"))
    return grid.join(new, ["sample_id", "snapshot"], "left").select(
        "sample_id",
        "snapshot",
        F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids"),
        F.coalesce("listed_bases", F.lit(0)).cast("bigint").alias("listed_bases"),
    )


def _last_snapshots(sample_runs: DataFrame) -> DataFrame:
    """Time of the last snapshot, ``_last``, of every run that has one."""
    runs = sample_runs.select(
        "sample_id", "run_start", "n_slices", slice_seconds("runtime_hours", "n_slices").alias("slice_s")
    ).where(F.col("slice_s").isNotNull())
    last = F.timestamp_micros(F.unix_micros("run_start") + F.col("n_slices") * F.col("slice_s") * F.lit(1_000_000))
    return runs.select("sample_id", last.alias("_last"))


def after_last_snapshot(seq_reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    """Listing rows from the last snapshot of their run on."""
    runs = broadcast_checked(_last_snapshots(sample_runs))
    return seq_reads.join(runs, "sample_id").where(F.col("listed_at") >= F.col("_last")).select(*seq_reads.columns)


def unseen_late_reads(seq_reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    """Per run: reads first listed at or after the last snapshot, which no slice processes."""
    runs = _last_snapshots(sample_runs)
    first = seq_reads.groupBy("sample_id", "read_id").agg(
        F.min("listed_at").alias("first_listed"), F.min("start_time").alias("start_time"),
        F.max(elapsed_seconds("listed_at", "start_time")).alias("_delay"),
    )
    late = first.join(broadcast_checked(runs), "sample_id").where(F.col("first_listed") >= F.col("_last"))
    agg = late.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_unseen"),
        F.sum(F.when(F.col("start_time") >= F.col("_last"), 1).otherwise(0)).alias("n_started_after_end"),
        F.max("_delay").alias("max_delay_s"),
    )
    return runs.select("sample_id").join(agg, "sample_id", "left").select(
        "sample_id",
        F.coalesce("n_unseen", F.lit(0)).cast("bigint").alias("n_unseen"),
        F.coalesce("n_started_after_end", F.lit(0)).cast("bigint").alias("n_started_after_end"),
        "max_delay_s",
    )


def duplex_candidate_pairs(
    seq_reads: DataFrame, max_gap_s: float = MAX_GAP_S, max_len_diff: float = MAX_LEN_DIFF, bucket_s: int = PAIR_BUCKET_S
) -> DataFrame:
    """Template/complement candidates: consecutive reads of a channel, close in time and length.

    "Consecutive" is the order of a channel's reads by (start_time, read_id). The window runs
    per (sample, channel, time bucket) rather than per channel, so a long run or a hot sample
    never puts one channel's whole history into a single task. The last read of a bucket
    meets the first read of the channel's next non-empty bucket in a second window over the
    bucket edges only (at most two reads per bucket), which keeps the pairing identical to
    one window over the whole channel without a join back to the reads.
    """
    reads = distinct_reads(seq_reads.select("read_id", "sample_id", "channel", "start_time", "duration_s", "read_length"))
    reads = reads.withColumn("_bucket", F.floor(F.unix_micros("start_time") / F.lit(bucket_s * 1_000_000)))
    grp = ["sample_id", "channel", "_bucket"]
    w = Window.partitionBy(*grp).orderBy("start_time", "read_id")
    nxt = reads.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lead("read_id").over(w).alias("_n_id"),
        F.lead("start_time").over(w).alias("_n_start"),
        F.lead("read_length").over(w).alias("_n_len"),
    )
    base = ["sample_id", "channel", "read_id", "start_time", "duration_s", "read_length"]
    inner = nxt.where(F.col("_n_id").isNotNull()).select(*base, F.col("_n_id").alias("complement_id"), "_n_start", "_n_len")
    # bucket edges (first and last read of every bucket): the read after a bucket's last read
    # is the next edge row of its channel, the first read of the next non-empty bucket
    edges = nxt.where((F.col("_rn") == 1) | F.col("_n_id").isNull())
    by_channel = Window.partitionBy("sample_id", "channel").orderBy("_bucket", "start_time", "read_id")
    edges = edges.select(
        "*",
        F.lead("read_id").over(by_channel).alias("_e_id"),
        F.lead("start_time").over(by_channel).alias("_e_start"),
        F.lead("read_length").over(by_channel).alias("_e_len"),
    )
    cross = edges.where(F.col("_n_id").isNull()).select(
        *base, F.col("_e_id").alias("complement_id"), F.col("_e_start").alias("_n_start"), F.col("_e_len").alias("_n_len")
    )
    nxt = inner.unionByName(cross)
    gap = elapsed_seconds("_n_start", "start_time") - F.col("duration_s")
    close = (gap >= 0) & (gap <= max_gap_s)
    similar = (
        F.col("read_length").isNotNull()
        & F.col("_n_len").isNotNull()
        & (F.abs(F.col("read_length") - F.col("_n_len")) <= max_len_diff * F.greatest("read_length", "_n_len"))
    )
    return nxt.where(F.col("complement_id").isNotNull() & close & similar).select(
        "sample_id", "channel", F.col("read_id").alias("template_id"), "complement_id"
    )


def reads_in_list(reads: DataFrame, ids: DataFrame, keys: tuple[str, ...] = ("read_id",)) -> DataFrame:
    """Rows of ``reads`` whose id (and any other ``keys``) appears in the id list ``ids``.

    A semi join: a read listed several times is kept once per row of ``reads``. Both sides grow with
    the cohort, so there is no hint: Spark broadcasts the list where its files are small and else
    shuffles both sides by id.
    """
    return reads.join(ids.select(*keys), list(keys), "left_semi")


def aligned_read_list(seq_reads: DataFrame, alignments: DataFrame) -> DataFrame:
    """Listed reads with at least one mapped record in the same sample, with their record count."""
    mapped = (
        alignments.where(is_mapped("flag"))
        .groupBy("sample_id", F.col("qname").alias("read_id"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    reads = distinct_reads(seq_reads.select("read_id", "sample_id", "read_length"))
    return reads.join(mapped, ["sample_id", "read_id"]).select("read_id", "sample_id", "read_length", "n_records")


def read_yield_summary(seq_reads: DataFrame, sample_runs: DataFrame) -> DataFrame:
    """Per sample and slice: reads, bases, N50 and median quality."""
    reads = distinct_reads(
        with_slices(seq_reads.select("read_id", "sample_id", "start_time", "read_length", "mean_qscore"), sample_runs)
    )
    return yield_figures(reads, ["sample_id", "slice"])


def run_yield_summary(seq_reads: DataFrame) -> DataFrame:
    """Per whole run (sample): reads, bases, N50 and median quality of every listed read."""
    reads = distinct_reads(seq_reads.select("read_id", "sample_id", "read_length", "mean_qscore"))
    return yield_figures(reads, ["sample_id"])


def yield_figures(reads: DataFrame, keys: list[str]) -> DataFrame:
    """n_reads, total_bases, n50 and median_q per group of distinct reads.

    Each read gives two histogram rows, its length and its quality, counted per distinct
    value; N50 and the median come from running counts over that histogram in one window
    pass, and the final figures are conditional aggregates rather than filtered branches, so
    the reads are consumed once and no group ever holds more than its distinct values.
    """
    both = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("read_length").cast("double").alias("value")),
        F.struct(F.lit(1).alias("kind"), F.col("mean_qscore").cast("double").alias("value")),
    )
    hist = reads.select(*keys, F.inline(both)).groupBy(*keys, "kind", "value").agg(F.count(F.lit(1)).alias("_c"))
    is_len, is_q = F.col("kind") == 0, F.col("kind") == 1
    known = F.col("value").isNotNull()
    # lengths run longest first, qualities lowest first; nulls last in both
    order = F.when(is_len, -F.col("value")).otherwise(F.col("value")).asc_nulls_last()
    part = Window.partitionBy(*keys, "kind")
    running = part.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.when(known, F.when(is_len, F.col("value").cast("bigint") * F.col("_c")).otherwise(F.col("_c")))
    hist = hist.withColumn("_w", weight).withColumn("_cum", F.sum("_w").over(running)).withColumn("_tot", F.sum("_w").over(part))
    r1 = F.floor((F.col("_tot") + 1) / 2)
    r2 = F.floor(F.col("_tot") / 2) + 1
    lo = F.col("_cum") - F.col("_c") + 1

    def middle(r):
        return F.max(F.when(is_q & known & (lo <= r) & (r <= F.col("_cum")), F.col("value")))

    return hist.groupBy(*keys).agg(
        F.sum(F.when(is_len, F.col("_c"))).cast("bigint").alias("n_reads"),
        F.sum(F.when(is_len, F.col("_w"))).cast("bigint").alias("total_bases"),
        F.max(F.when(is_len & known & (F.col("_cum") * 2 >= F.col("_tot")), F.col("value"))).cast("bigint").alias("n50"),
        ((middle(r1) + middle(r2)) / 2.0).alias("median_q"),
    )


def read_length_quantiles_approx(seq_reads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate read-length deciles per sample (rank error about 1/accuracy of the reads)."""
    reads = distinct_reads(seq_reads.where(F.col("read_length").isNotNull()).select("read_id", "sample_id", "read_length"))
    q = F.percentile_approx("read_length", [0.1, 0.5, 0.9], accuracy)
    return reads.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_reads"), q.alias("_q")).select(
        "sample_id", "n_reads", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90")
    )


def passing(read_length="read_length", mean_qscore="mean_qscore", max_len: int = MAX_LEN, min_q: float = MIN_Q):
    return F.coalesce((F.col(read_length) <= max_len) & (F.col(mean_qscore) >= min_q), F.lit(False))


def slice_counts(reads_with_slices: DataFrame) -> DataFrame:
    """Per (sample, slice): reads, passing reads and passing bases (reads already distinct).

    Uses the ``is_pass`` column when present, else the read filter on length and quality.
    """
    ok = F.col("is_pass") if "is_pass" in reads_with_slices.columns else passing()
    return reads_with_slices.groupBy("sample_id", "slice").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("n_pass"),
        F.coalesce(F.sum(F.when(ok, F.col("read_length"))), F.lit(0)).cast("bigint").alias("pass_bases"),
    )
