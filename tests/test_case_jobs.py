"""Gene losses, amplicons, pore use, cohort frequencies, bad bins and the report line against plain versions."""

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest

from ploidy.functions.poisson import poisson_cdf
from ploidy.operators import alignments as al
from ploidy.operators import focal as fc
from ploidy.operators.amplicons import amplicon_groups
from ploidy.operators.losses import gene_loss_calls
from ploidy.operators.methylation import telling_states
from ploidy.operators.pores import pore_occupancy
from ploidy.plans import copynumber, focal, methylation, reads, report
from ploidy.sources.tables import Tables


@pytest.mark.parametrize("mean", [0.0, 1e-3, 0.7, 12.0, 150.0, 600.0])
def test_poisson_tail_equals_the_sum(mean):
    counts = np.unique(np.linspace(0, 2 * mean + 8, 25).astype(int))
    terms = lambda k: math.fsum(math.exp(-mean + i * math.log(mean) - math.lgamma(i + 1)) for i in range(k + 1)) if mean else 1.0
    want = [terms(k) for k in counts]
    assert poisson_cdf(counts, np.full(len(counts), mean)) == pytest.approx(want, rel=1e-10, abs=1e-300)


def test_poisson_tail_of_deep_runs():
    assert poisson_cdf(np.array([10**6]), np.array([1e6])) == pytest.approx([0.5002659], abs=1e-6)


def test_lost_genes_equal_a_plain_version(spark, small_dir):
    """Counts are made up: even depth of 40 a bin, and none in the bins of one gene."""
    t = Tables(spark, small_dir)
    floor = {r.bin_id for r in fc.control_floor(t.control_profile).collect()}
    bins = t.control_profile.toPandas().merge(t.bin_gc.toPandas()[["bin_id", "chrom_arm"]], on="bin_id")
    bins = bins[bins.bin_id.isin(floor)].reset_index(drop=True)
    genes = {g.gene.strip() for g in t.gene_catalog.collect() if "-" in g.direction}
    texts = bins.gene.fillna("").str.replace(r"[\[\]]", "", regex=True)
    members = {g: set(bins.bin_id[texts.str.contains(rf"(?<!\w){re.escape(g)}(?!\w)", regex=True)]) for g in genes}
    members = {g: b for g, b in members.items() if b}
    gone = sorted(members, key=lambda g: (-len(members[g]), g))[0]
    rng = np.random.default_rng(3)
    bins["bincount"] = rng.poisson(40 * bins.reads / bins.reads.mean())
    bins.loc[bins.bin_id.isin(members[gone]), "bincount"] = 0
    gained = bins.iloc[[5, 6]]
    counts = spark.createDataFrame([("T1", int(b), int(n)) for b, n in zip(bins.bin_id, bins.bincount)], "sample_id string, bin_id long, bincount long")
    gains = spark.createDataFrame([("T1", r.chromosome, r.start) for r in gained.itertuples()], "sample_id string, chromosome string, start long")
    got = gene_loss_calls(counts, gains, t.control_profile, t.gene_catalog, t.bin_gc).toPandas().set_index(["gene", "chrom_arm"])
    want = {}
    for g, own in members.items():
        for arm, part in bins[bins.bin_id.isin(own)].groupby("chrom_arm"):
            rest = bins[(bins.chrom_arm == arm) & ~bins.bin_id.isin(own) & ~bins.bin_id.isin(gained.bin_id)]
            want[g, arm] = (len(part), part.bincount.sum(), rest.bincount.sum() * part.reads.sum() / rest.reads.sum())
    assert set(got.index) == set(want)
    for key, (n, observed, expected) in want.items():
        row = got.loc[key]
        assert (row.n_bins, row.observed) == (n, observed) and row.expected == pytest.approx(expected)
    order = np.sort(got.p_value)
    below = order[order <= 0.02 * np.arange(1, len(order) + 1) / len(order)]
    assert (got.is_lost == (got.p_value <= below.max())).all()
    assert got.loc[gone].is_lost.all() and got.is_lost.sum() < len(got) / 2


def test_regions_that_reads_join_share_an_amplicon(spark):
    bins = [(i, "50k", i, c, 100 * k, 100 * k + 100) for i, (c, k) in enumerate((c, k) for c in ("chr2", "chr10") for k in range(10))]
    genome = spark.createDataFrame(bins, "bin_id long, bin_set string, bin_no int, chrom string, start long, end long")
    found = [("chr10", 0), ("chr10", 1), ("chr2", 1), ("chr2", 2), ("chr2", 5), ("chr2", 6), ("chr2", 8), ("chr2", 9)]
    gains = spark.createDataFrame([("T1", c, 100 * k, 100 * k + 100) for c, k in found], "sample_id string, chromosome string, start long, stop long")
    made_up = {
        "a": [("chr2", 150), ("chr10", 50), ("chr10", 60), ("chr2", 160)], "b": [("chr2", 299), ("chr10", 199)],  # two reads join these
        "c": [("chr2", 500), ("chr2", 800)], "d": [("chr2", 150), ("chr2", 450)],  # one read is too few; the other leaves the regions
    }
    records = spark.createDataFrame([("T1", q, c, p) for q, places in made_up.items() for c, p in places], "sample_id string, qname string, rname string, pos0 long")
    rows = amplicon_groups(records, gains, genome).orderBy("amplicon", "chromosome").collect()
    assert [(r.chromosome, r.start, r.stop, r.n_bins, r.link_reads, r.amplicon) for r in rows] == [
        ("chr10", 0, 200, 2, 2, 1), ("chr2", 100, 300, 2, 2, 1), ("chr2", 500, 700, 2, 1, 2), ("chr2", 800, 1000, 2, 1, 3)
    ]


def test_busy_time_equals_a_count_of_moments(spark):
    origin = dt.datetime(2026, 3, 1)
    runs = spark.createDataFrame([("T1", origin, 0.05, 3), ("T2", origin, 0.05, 0), ("T3", origin, 0.05, 2)], "sample_id string, run_start timestamp, runtime_hours double, n_slices int")
    listed = [(1, -20, 30.0), (1, 5, 100.0), (1, 5, 100.0), (1, 50, 20.0), (1, 170, 1e9), (2, 59, 2.0), (2, 61, 1.0), (3, 10, float("nan")), (3, 20, 0.0), (4, 30, None), (5, 500, 9.0)]
    rows = [("T1", c, origin + dt.timedelta(seconds=s), d) for c, s, d in listed] + [("T2", 1, origin, 5.0)]
    got = pore_occupancy(spark.createDataFrame(rows, "sample_id string, channel int, start_time timestamp, duration_s double"), runs).orderBy("slice").collect()
    busy = {(c, moment) for c, s, d in listed if d and d > 0 for moment in range(max(s, 0), int(min(s + d, 180)))}
    assert [r.slice for r in got] == [1, 2, 3] and {r.sample_id for r in got} == {"T1"}
    for r in got:
        own = [(c, m) for c, m in busy if m // 60 + 1 == r.slice]
        assert (r.n_channels, r.n_active, r.busy_s) == (5, len({c for c, _ in own}), pytest.approx(len(own)))
        assert r.occupancy == pytest.approx(len(own) / 300)


def test_telling_probes_come_first(spark):
    states = {"p1": "110", "p2": "10", "p3": "1100", "p4": "111", "p5": "01"}
    rows = [(f"T{i}", "hg38", p, s == "1") for p, found in states.items() for i, s in enumerate(found)] + [("T0", "t2t", "p4", True)]
    got = telling_states(spark.createDataFrame(rows, "sample_id string, ref_build string, probe_id string, methylated boolean"), 4).toPandas()
    first = got.drop_duplicates(["ref_build", "probe_id"]).set_index(["ref_build", "probe_rank"]).sort_index()
    assert first.loc["hg38"].probe_id.tolist() == ["p3", "p1", "p2", "p5"] and first.loc["hg38"].n_split.tolist() == [4, 2, 1, 1]
    assert len(got) == 4 + 3 + 2 + 2 + 1


def test_bad_bins_follow_the_pooled_controls(spark, small_dir, tmp_path):
    got = copynumber.bad_bins_build(spark, small_dir, str(tmp_path / "bad.parquet")).toPandas().set_index("bin_id")
    t = Tables(spark, small_dir)
    controls = [r.sample_id for r in t.sample_runs.where("is_control").collect()]
    counts = al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, "5k").toPandas()
    pooled = counts[counts.sample_id.isin(controls)].groupby("bin_id").bincount.sum()
    assert got.bincount.to_dict() == {b: pooled.get(b, 0) for b in got.index}
    chrom = t.genome_bins.toPandas().set_index("bin_id").chrom[got.index]
    spread = 1.4826 * got.deviation[chrom != "chrY"].abs().median()
    assert got.deviation.groupby(chrom).median().abs().max() < 1e-12
    sure = got[(chrom != "chrY") & got.deviation.notna() & ((got.deviation.abs() - 3 * spread).abs() > 1e-6)]
    assert (sure.is_bad == (sure.deviation.abs() > 3 * spread)).all() if spread >= 1e-6 else sure.is_bad.isna().all()
    assert got.is_bad[(chrom == "chrY") | got.deviation.isna()].all()
    written = spark.read.parquet(str(tmp_path / "bad.parquet")).toPandas()
    assert set(written.bin_no) == set(got.bin_no[got.is_bad == True]) and set(written.bin_set) == {"5k"}  # is_bad may be null


def test_frequencies_count_called_tumours(spark, mid_dir):
    got = copynumber.cohort_gain_loss_frequency(spark, mid_dir).toPandas().set_index("bin_id")
    t = Tables(spark, mid_dir)
    noise = copynumber.noise_mad(spark, mid_dir).toPandas().set_index("sample_id").noise
    tumours = [r.sample_id for r in t.sample_runs.where("not is_control").collect() if noise.get(r.sample_id, 0) >= 1e-6]
    profile = copynumber.copy_number_profile(spark, mid_dir).toPandas()
    profile = profile[profile.sample_id.isin(tumours)]
    strong = (profile.seg_mean_log2.abs() >= 0.5 * profile.sample_id.map(noise)) & (profile.seg_mean_log2 != 0)
    assert (got.n_samples == len(tumours)).all() and len(got) == profile.bin_id.nunique()
    for name, called in (("n_gain", strong & (profile.seg_mean_log2 > 0)), ("n_loss", strong & (profile.seg_mean_log2 < 0))):
        want = profile[called].bin_id.value_counts()
        assert got[name].to_dict() == {b: want.get(b, 0) for b in got.index}


def test_the_report_line_agrees_with_the_single_reports(spark, mid_dir):
    got = report.case_report(spark, mid_dir).toPandas().set_index("sample_id")
    t = Tables(spark, mid_dir)
    stats = al.cnv_bin_stats(t.alignments, t.duplex_pairs, t.genome_bins, "5k").toPandas().set_index("sample_id")
    arms = copynumber.arm_gain_loss_calls(spark, mid_dir).toPandas()
    lost = focal.gene_loss_calls(spark, mid_dir).where("is_lost").toPandas()
    alike = methylation.methylation_neighbours(spark, mid_dir).where("rank = 1").toPandas()
    assert set(got.index) == {r.sample_id for r in t.sample_runs.collect()}
    for sample, row in got.iterrows():
        assert (row.total_reads, row.median_bincount) == tuple(stats.loc[sample, ["total_reads", "median_bincount"]])
        for call, column in (("gain", row.gained_arms), ("loss", row.lost_arms)):
            assert set(column) == set(arms.chrom_arm[(arms.sample_id == sample) & (arms.call == call)])
            assert list(column) == sorted(column, key=lambda a: (int(a[:-1].replace("X", "23").replace("Y", "24")), a[-1]))
        assert list(row.deleted_genes) == sorted(set(lost.gene[lost.sample_id == sample]))
        assert list(row.neighbours) == sorted(set(alike.neighbour_id[alike.sample_id == sample]))


@pytest.mark.parametrize("job", [
    focal.gene_loss_calls, focal.amplicon_groups, reads.pore_occupancy, copynumber.cohort_gain_loss_frequency,
    copynumber.bad_bins_build, methylation.classifier_training_table, report.case_report,
])
def test_repeated_and_missing_values_do_no_harm(spark, odd_dir, job):
    rows = job(spark, odd_dir).toPandas()
    keys = [c for c in ("sample_id", "gene", "chrom_arm", "chromosome", "start", "slice", "bin_id", "ref_build", "probe_id") if c in rows.columns]
    assert isinstance(rows, pd.DataFrame) and not rows.duplicated(keys).any()
