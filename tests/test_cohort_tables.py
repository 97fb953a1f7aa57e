"""Cohort jobs against plain Python over the results of the jobs they build on."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ploidy.operators import focal as fc
from ploidy.operators import alignments as al
from ploidy.plans import copynumber, focal, genome, methylation
from ploidy.sources.tables import Tables


def test_gain_slices_equal_reports_of_cut_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    seen, slices = defaultdict(list), defaultdict(list)
    for r in t.alignments.select("sample_id", "time_slice").distinct().collect():
        slices[r[0]].append(r[1])
    for k in sorted({s for x in slices.values() for s in x}):
        counts = al.cnv_bin_counts(t.alignments.where(F.col("time_slice") <= k), t.duplex_pairs, t.genome_bins, "50k")
        for r in fc.focal_report(counts, t.control_profile, t.gene_catalog).collect():
            if k in slices[r["sample_id"]]:
                seen[r["sample_id"], r["chromosome"], r["start"]].append(k)
    want = set()
    for key, ks in seen.items():
        run = sorted(slices[key[0]])
        tail = [s for i, s in enumerate(run) if all(x in ks for x in run[i:])]
        if tail:
            want.add((*key, min(ks), tail[0], len(run)))
    got = focal.gain_first_slice(spark, small_dir).collect()
    assert want and {(r["sample_id"], r["chromosome"], r["start"], r["first_slice"], r["stable_slice"], r["total_slices"]) for r in got} == want
    assert len(got) == len(want)


def test_control_profile_pools_control_runs(spark, small_dir):
    controls = {r[0] for r in Tables(spark, small_dir).sample_runs.where("is_control").select("sample_id").collect()}
    want = defaultdict(int)
    for r in genome.cnv_bin_counts(spark, small_dir, "50k").select("sample_id", "bin_id", "bincount").toLocalIterator():
        want[r[1]] += r[2] if r[0] in controls else 0
    profile = focal.control_profile_build(spark, small_dir)
    got = profile.toPandas()
    assert dict(zip(got.bin_id, got.reads)) == want
    assert got.proportion.mean() == pytest.approx(1)
    t = Tables(spark, small_dir)
    counts = al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, "50k")
    assert fc.focal_report(counts, profile, t.gene_catalog).columns == focal.focal_amplification_report(spark, small_dir).columns


def test_gene_copy_table(spark, small_dir):
    t = Tables(spark, small_dir)
    texts = {r["bin_id"]: r["gene_text"] for r in focal.flag_genes(spark, small_dir).collect()}
    names = {r["gene"].strip() for r in t.gene_catalog.collect() if r["gene"] and r["gene"].strip()}
    bins = {n: {b for b, x in texts.items() if re.search(rf"(?<!\w){re.escape(n)}(?!\w)", x)} for n in names}
    of_bin = defaultdict(list)
    for n, found in bins.items():
        for b in found:
            of_bin[b].append(n)
    ratios = defaultdict(list)
    for r in focal.control_ratio(spark, small_dir).where(F.col("bin_id").isin(list(of_bin))).collect():
        for n in of_bin[r["bin_id"]]:
            ratios[r["sample_id"], n].append(r["ratio"])
    got = focal.gene_copy_table(spark, small_dir).collect()
    samples = {r["sample_id"] for r in got}
    assert len(got) == len(samples) * len(names) and {r["gene"] for r in got} == names
    for r in got:
        values = ratios[r["sample_id"], r["gene"]]
        assert r["n_bins"] == len(values)
        if values:
            assert (r["median_ratio"], r["min_ratio"], r["max_ratio"]) == pytest.approx((np.median(values), min(values), max(values)))
        else:
            assert r["median_ratio"] is None
    lost = {r["bin_id"] for r in focal.lost_important_bins(spark, small_dir).collect()}
    assert all(r["n_lost"] == len(bins[r["gene"]] & lost) for r in got)


def test_undo_weak_splits(spark, small_dir):
    good = {r["bin_id"]: r for r in genome.anti_bad_bins(spark, small_dir).collect()}
    arm = {r["bin_id"]: r["chrom_arm"] for r in Tables(spark, small_dir).bin_gc.collect()}
    values = defaultdict(list)
    for r in copynumber.laplace_ratio(spark, small_dir).collect():
        if r["bin_id"] in good:
            b = good[r["bin_id"]]
            values[r["sample_id"]].append((b["bin_no"], b["start"], arm[r["bin_id"]], np.log2(r["ratio"])))
    want = {}
    for sample, rows in values.items():
        rows.sort()
        d = np.sort(np.abs(np.diff([r[3] for r in rows])))
        m = round(0.95 * (len(rows) - 1))
        sd = np.sqrt(1.3178 * (d[:m] ** 2).sum() / (2 * m))
        for a in {r[2] for r in rows}:
            on_arm = [r for r in rows if r[2] == a]
            segs = [on_arm[i : i + 10] for i in range(0, len(on_arm), 10)]
            while len(segs) > 1:
                gaps = [abs(np.median([r[3] for r in p]) - np.median([r[3] for r in q])) for p, q in zip(segs, segs[1:])]
                if min(gaps) >= 0.5 * sd:
                    break
                k = next(i for i, g in enumerate(gaps) if g <= min(gaps) + 1e-9)
                segs[k : k + 2] = [segs[k] + segs[k + 1]]
            for s in segs:
                want[sample, a, s[0][1]] = (s[-1][1], len(s), np.median([r[3] for r in s]))
    got = {(r["sample_id"], r["chrom_arm"], r["loc_start"]): (r["loc_end"], r["num_mark"], r["level"]) for r in copynumber.undo_weak_splits(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_methylation_neighbours(spark, small_dir, monkeypatch):
    from ploidy.operators import methylation as me

    monkeypatch.setattr(me, "SAMPLE_BLOCK", 3)
    rng = np.random.default_rng(5)
    probes = [(f"cg{i:03}", b) for b in ("hg38", "t2t") for i in range(90)]
    rows = [(f"S{s:02}", b, p, bool(rng.random() < 0.3 + 0.05 * (s % 5))) for s in range(11) for p, b in probes if rng.random() < 0.55]
    rows += [("S99", b, p, m) for s, b, p, m in rows if s == "S01"]  # a tie with S01
    states = spark.createDataFrame(rows, "sample_id string, ref_build string, probe_id string, methylated boolean")
    got = me.methylation_neighbours(states, spark.createDataFrame(probes, "probe_id string, ref_build string")).collect()
    by = defaultdict(dict)
    for s, b, p, m in rows:
        by[s, b][p] = m
    want = set()
    for (s, b), x in by.items():
        near = []
        for (o, c), y in by.items():
            both = x.keys() & y.keys()
            if o != s and c == b and len(both) >= 20:
                near.append((-sum(x[p] == y[p] for p in both) / len(both), -len(both), o))
        want |= {(s, b, i + 1, o, -n, round(-v, 9)) for i, (v, n, o) in enumerate(sorted(near)[:5])}
    assert {(*r[:5], round(r[5], 9)) for r in got} == want and len(got) == len(want)
    assert methylation.methylation_neighbours(spark, small_dir).columns == ["sample_id", "ref_build", "rank", "neighbour_id", "n_common", "similarity"]
