"""Base-modification calls: repair join, 5hmC folding, per-site frequency, probe states,
approximate site counts and a nearest-centroid methylation classifier.

Calls are the largest table with the alignments. The per-(read, site) fold and the
per-site frequency both group by the site, so the calls are hash-partitioned once by
site and both aggregations run on that partitioning without a second shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ploidy.operators.alignments import filter_alignments
from ploidy.operators.joins import BROADCAST_MAX_ROWS, bounded_count, broadcast_checked, interval_join, tile_intervals
from ploidy.session import ship_package
from ploidy.sources.tables import cut_lineage

READ_SITE = ["sample_id", "read_id", "ref_build", "chrom", "ref_pos", "strand"]
SITE = ["sample_id", "ref_build", "chrom", "ref_pos", "strand"]
MARGIN = 25
# Bases in a tile of the lookup of probes.
PROBE_TILE = 1024
THRESHOLD = 0.5
# Calls that one task folds at most. Their hash tables take about 700 MB.
CALLS_PER_TASK = 1 << 18
# A sketch has two to this power of cells, for a standard error of 0.8 %.
SKETCH_BITS = 14
# Samples compared with as many others in one task, and probes unpacked at once.
SAMPLE_BLOCK, PROBE_BLOCK = 256, 1 << 16


def distinct_calls(mod_calls: DataFrame, keys: list[str] = READ_SITE) -> DataFrame:
    """Calls without repeated rows, dealt out by ``keys`` so that tasks grow in number and not in size."""
    calls = mod_calls.select(*READ_SITE, "mod_code", "call_prob", "is_primary")
    tasks = -(-calls.count() // CALLS_PER_TASK)
    many = tasks > calls.sparkSession.sparkContext.defaultParallelism
    return (calls.repartition(tasks, *keys) if many else calls.repartition(*keys)).distinct()


def collapse_mods(mod_calls: DataFrame, partition_by_site: bool = False) -> DataFrame:
    """One row per (read, site): 5hmC folded into 5mC, probabilities of distinct calls summed and capped at 1.

    Repeated rows count once. The calls are dealt out once, by site or by read and site; the
    three aggregations (repeats, codes, reads) all run on that partitioning.
    """
    calls = distinct_calls(mod_calls, SITE if partition_by_site else READ_SITE)
    codes = calls.groupBy(*READ_SITE, "mod_code").agg(F.sum("call_prob").alias("_prob"), F.max("is_primary").alias("_primary"))
    return codes.groupBy(*READ_SITE).agg(
        F.least(F.sum("_prob"), F.lit(1.0)).alias("prob"),
        F.count(F.lit(1)).cast("int").alias("n_codes"),
        F.max("_primary").alias("is_primary"),
    )


def site_frequency(collapsed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per site: distinct reads, reads called modified (summed probability >= threshold), frequency."""
    return collapsed.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum(F.when(F.col("prob") >= threshold, 1).otherwise(0)).cast("bigint").alias("n_mod"),
    ).withColumn("frequency", F.col("n_mod") / F.col("n_reads"))


def site_methylation_frequency(mod_calls: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    return site_frequency(collapse_mods(mod_calls, partition_by_site=True), threshold)


def _probe_windows(probes: DataFrame, margin: int) -> DataFrame:
    return probes.select(
        F.col("probe_id"),
        F.col("ref_build").alias("_p_build"),
        F.col("chrom").alias("_p_chrom"),
        (F.col("start") - margin).alias("_p_lo"),
        (F.col("end") + margin).alias("_p_hi"),
    ).distinct()


def calls_near_probes(mod_calls: DataFrame, probes: DataFrame, margin: int = MARGIN) -> DataFrame:
    """Calls that :func:`probe_states` can use, chosen before they are dealt out by read and site.

    An array covers a few percent of all sites. A site is kept or left out with all its calls, so folding
    them gives the same. Probes too many to broadcast choose nothing, as all calls would be shuffled for it.
    """
    windows = _probe_windows(probes, margin).drop("probe_id")
    if bounded_count(tile_intervals(windows, "_p_lo", F.col("_p_hi"), PROBE_TILE), BROADCAST_MAX_ROWS) > BROADCAST_MAX_ROWS:
        return mod_calls
    return interval_join(mod_calls, windows, ["ref_build", "chrom"], ["_p_build", "_p_chrom"], "ref_pos", "_p_lo", "_p_hi", how="left_semi", end_inclusive=True, tile=PROBE_TILE)


def probe_states(collapsed: DataFrame, probes: DataFrame, margin: int = MARGIN, threshold: float = THRESHOLD) -> DataFrame:
    """Per (sample, build, probe): summed calls within ``margin`` bases of the probe and their state.

    Probes are a fixed table; the call-to-probe lookup is a tiled interval join on
    (build, chrom), so every call probes a hash table instead of scanning probes.
    """
    win = _probe_windows(probes, margin)
    calls = collapsed.select("sample_id", "ref_build", "chrom", "ref_pos", "prob")
    hit = interval_join(calls, win, ["ref_build", "chrom"], ["_p_build", "_p_chrom"], "ref_pos", "_p_lo", "_p_hi", end_inclusive=True, tile=PROBE_TILE)
    return hit.groupBy("sample_id", "ref_build", "probe_id").agg(
        F.count(F.lit(1)).alias("n_calls"), F.avg("prob").alias("mean_prob")
    ).withColumn("methylated", F.col("mean_prob") >= threshold)


def telling_states(states: DataFrame, top: int) -> DataFrame:
    """The states of the ``top`` probes of each build that tell the most pairs of samples apart.

    ``n_split`` is the number of those pairs. Ties go to the probe with more samples, then by name.
    """
    high = F.count_if("methylated")
    probes = states.groupBy("ref_build", "probe_id").agg(F.count(F.lit(1)).alias("n_samples"), (high * (F.count(F.lit(1)) - high)).alias("n_split"))
    # One row per probe of an array, however many samples there are.
    order = Window.partitionBy("ref_build").orderBy(F.desc("n_split"), F.desc("n_samples"), "probe_id")
    chosen = probes.withColumn("probe_rank", F.row_number().over(order)).where(F.col("probe_rank") <= top)
    return states.join(broadcast_checked(chosen, grows=True), ["ref_build", "probe_id"]).select(
        "sample_id", "ref_build", "probe_id", "probe_rank", "n_samples", "n_split", "methylated"
    )


def probe_coverage(states: DataFrame, probes: DataFrame, mod_calls: DataFrame) -> DataFrame:
    """Per (sample, build) of the calls: probes with a state, share of the build's probes
    covered, mean calls per covered probe and share of covered probes called methylated.

    A classifier needs enough covered probes; a (sample, build) without any covered probe
    still gets a row with zero coverage.
    """
    per = states.groupBy("sample_id", "ref_build").agg(
        F.count(F.lit(1)).alias("n_probes_covered"),
        F.avg("n_calls").alias("calls_per_probe"),
        F.avg(F.col("methylated").cast("double")).alias("share_methylated"),
    )
    totals = probes.groupBy("ref_build").agg(F.countDistinct("probe_id").alias("n_probes"))
    pairs = mod_calls.select("sample_id", "ref_build").distinct()
    return (
        pairs.join(per, ["sample_id", "ref_build"], "left")
        .join(F.broadcast(totals), "ref_build", "left")
        .select(
            "sample_id",
            "ref_build",
            F.coalesce("n_probes_covered", F.lit(0)).cast("bigint").alias("n_probes_covered"),
            F.col("n_probes").cast("bigint").alias("n_probes"),
            F.try_divide(F.coalesce("n_probes_covered", F.lit(0)).cast("double"), F.col("n_probes")).alias("coverage"),
            "calls_per_probe",
            "share_methylated",
        )
    )


def repair_join(mod_calls: DataFrame, alignments: DataFrame, by_read: bool = False) -> DataFrame:
    """Each read's distinct calls carried onto its distinct usable aligned records.

    Both sides are hash-partitioned by (sample, read) before they are de-duplicated: that
    partitioning already satisfies the de-duplication and the join, so each table is
    shuffled once instead of once for ``distinct`` and again for the join. Tables that lie in buckets
    by read (``by_read``, see ``sources.by_read``) aren't shuffled at all.
    """
    deal = (lambda df: df) if by_read else (lambda df: df.repartition("sample_id", "read_id"))
    recs = filter_alignments(alignments).select(
        "sample_id", F.col("qname").alias("read_id"), "flag", "rname", "pos", "time_slice", "mapq", "cigar", "aln_score"
    )
    recs = deal(recs).distinct()
    calls = deal(mod_calls).distinct()
    return calls.join(recs, ["sample_id", "read_id"]).select(
        "sample_id", "read_id", "flag", "rname", "pos", "ref_build", "ref_pos", "strand", "mod_code", "call_prob"
    )


def mod_site_count_approx(mod_calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (sample, build): exact call count and HyperLogLog++ estimate of distinct sites."""
    return mod_calls.groupBy("sample_id", "ref_build").agg(
        F.count(F.lit(1)).alias("n_calls"), F.approx_count_distinct(_site_text(), rsd).alias("n_sites_approx")
    )


def _site_text() -> Column:
    return F.concat_ws("\u0000", "chrom", F.col("ref_pos").cast("string"), "strand")


def site_sketches(mod_calls: DataFrame) -> DataFrame:
    """Per (sample, build): calls and a HyperLogLog sketch of their sites, to be merged with those of other calls."""
    return mod_calls.groupBy("sample_id", "ref_build").agg(
        F.count(F.lit(1)).alias("n_calls"), F.hll_sketch_agg(_site_text(), SKETCH_BITS).alias("sites")
    )


def coverage_by_step(sketches: DataFrame, step: str) -> DataFrame:
    """Calls and approximate sites of each (sample, build) after every ``step``, from the sketches of the single steps."""
    so_far = Window.partitionBy("sample_id", "ref_build").orderBy(step)
    merged = F.hll_union_agg("sites").over(so_far)
    return sketches.select("sample_id", "ref_build", step, F.sum("n_calls").over(so_far).alias("n_calls"), F.hll_sketch_estimate(merged).alias("n_sites_approx"))


def train_centroids(states: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (class, build, probe): sum and count of the methylated state over labelled samples."""
    return (
        states.join(labels.select("sample_id", "label"), "sample_id")
        .groupBy("label", "ref_build", "probe_id")
        .agg(F.sum(F.col("methylated").cast("double")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )


def classify(states: DataFrame, centroids: DataFrame, own_labels: DataFrame | None = None) -> DataFrame:
    """Nearest centroid per (sample, build) by mean squared difference over shared probes.

    With ``own_labels`` (the sample's class in training), the sample's own state is
    removed from its class centroid first, giving leave-one-out scores for training
    samples without a second training pass.
    """
    s = states.select("sample_id", "ref_build", "probe_id", F.col("methylated").cast("double").alias("_x"))
    if own_labels is not None:
        s = s.join(own_labels.select("sample_id", F.col("label").alias("_own")), "sample_id", "left")
    else:
        s = s.withColumn("_own", F.lit(None).cast("string"))
    j = s.join(centroids, ["ref_build", "probe_id"])
    self_in = F.col("_own").isNotNull() & (F.col("_own") == F.col("label"))
    n = F.when(self_in, F.col("_n") - 1).otherwise(F.col("_n"))
    tot = F.when(self_in, F.col("_sum") - F.col("_x")).otherwise(F.col("_sum"))
    j = j.withColumn("_c", F.when(n > 0, tot / n)).where(F.col("_c").isNotNull())
    dist = j.groupBy("sample_id", "ref_build", "label").agg(
        F.avg((F.col("_x") - F.col("_c")) ** 2).alias("distance"), F.count(F.lit(1)).alias("n_probes")
    )
    best = dist.groupBy("sample_id", "ref_build").agg(
        F.min_by(F.struct("label", "distance", "n_probes"), F.struct("distance", "label")).alias("_b"),
        F.count(F.lit(1)).alias("n_classes"),
    )
    return best.select(
        "sample_id",
        "ref_build",
        F.col("_b.label").alias("predicted_class"),
        F.col("_b.distance").alias("distance"),
        F.col("_b.n_probes").alias("n_probes"),
        "n_classes",
    )


def _packed_states(states: DataFrame, probes: DataFrame) -> DataFrame:
    """One row per (sample, build): a bit for every probe with a state and one for every methylated probe."""
    numbered = probes.select("ref_build", "probe_id").distinct().withColumn(
        "_no", F.row_number().over(Window.partitionBy("ref_build").orderBy("probe_id")) - 1
    )
    rows = states.join(broadcast_checked(numbered), ["ref_build", "probe_id"]).select("sample_id", "ref_build", "_no", "methylated")

    def pack(group: pa.Table) -> pa.Table:
        at, high = group["_no"].to_numpy(), group["methylated"].to_numpy()
        bits = np.zeros((2, int(at.max()) + 1), np.uint8)
        bits[0, at], bits[1, at[high]] = 1, 1
        known, methylated = np.packbits(bits, axis=1)
        return group.select(["sample_id", "ref_build"]).slice(0, 1).append_column("known", pa.array([known.tobytes()])).append_column(
            "methylated", pa.array([methylated.tobytes()])
        )

    return rows.groupBy("sample_id", "ref_build").applyInArrow(pack, "sample_id string, ref_build string, known binary, methylated binary")


def _unpacked(rows: list[bytes], start: int) -> np.ndarray:
    """Bits of the probes from ``start`` on, one row per sample, at most ``PROBE_BLOCK`` columns."""
    part = [np.frombuffer(r, np.uint8)[start // 8 : (start + PROBE_BLOCK) // 8] for r in rows]
    out = np.zeros((len(part), max(map(len, part))), np.uint8)
    for row, found in zip(out, part):
        row[: len(found)] = found
    return np.unpackbits(np.pad(out, ((0, 0), (0, PROBE_BLOCK // 8 - out.shape[1]))), axis=1).astype(np.float32)


def methylation_neighbours(states: DataFrame, probes: DataFrame, k: int = 5, min_common: int = 20) -> DataFrame:
    """For every (sample, build) the ``k`` others that agree on most of the probes both have a state for.

    A sample's states fit into two bits a probe. Samples are dealt to blocks, every task compares two
    blocks by matrix products and keeps the ``k`` best of each sample, so no pair of samples is shuffled.
    """
    packed = cut_lineage(_packed_states(states, probes))
    blocks = -(-packed.count() // SAMPLE_BLOCK) or 1
    own = F.pmod(F.xxhash64("sample_id"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = packed.select("*", own.alias("_asked"), every.alias("_other"), F.lit(True).alias("_asks"))
    others = packed.select("*", own.alias("_other"), every.alias("_asked"), F.lit(False).alias("_asks"))

    def compare(group: pa.Table) -> pa.Table:
        sides = [group.filter(pc.equal(group["_asks"], side)).to_pydict() for side in (True, False)]
        ids, other_ids = (s["sample_id"] for s in sides)
        common = np.zeros((len(ids), len(other_ids)))
        equal = common.copy()
        for start in range(0, 8 * max(map(len, group["known"].to_pylist())), PROBE_BLOCK) if ids and other_ids else ():
            (known, high), (other_known, other_high) = ((_unpacked(s["known"], start), _unpacked(s["methylated"], start)) for s in sides)
            common += known @ other_known.T
            equal += high @ other_high.T + (known - high) @ (other_known - other_high).T
        out = []
        for i, sample in enumerate(ids):
            near = [(-equal[i, j] / common[i, j], -common[i, j], other_ids[j]) for j in np.flatnonzero(common[i] >= max(min_common, 1)) if other_ids[j] != sample]
            out += [(sample, group["ref_build"][0].as_py(), other, int(-n), -s) for s, n, other in sorted(near)[:k]]
        names = ["sample_id", "ref_build", "neighbour_id", "n_common", "similarity"]
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], names=names)

    ship_package(states.sparkSession)
    best = asked.unionByName(others).groupBy("ref_build", "_asked", "_other").applyInArrow(
        compare, "sample_id string, ref_build string, neighbour_id string, n_common long, similarity double"
    )
    order = Window.partitionBy("sample_id", "ref_build").orderBy(F.desc("similarity"), F.desc("n_common"), "neighbour_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("sample_id", "ref_build", "rank", "neighbour_id", "n_common", "similarity")
