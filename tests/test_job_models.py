"""Jobs whose result has no SQL statement, checked against pandas/NumPy versions on the small tables."""

import math

import numpy as np
import pandas as pd
import pytest

from ploidy.functions.lowess import lowess_at
from ploidy.plans import copynumber, methylation, reads
from ploidy.sources.tables import Tables


def _median(v) -> float:
    v = np.sort(np.asarray(v, dtype=float))
    n = len(v)
    return float((v[(n - 1) // 2] + v[n // 2]) / 2.0)


@pytest.fixture(scope="module")
def corrected(spark, small_dir):
    """gc_lowess output with each bin's 5k position, good-bin mark and arm (pandas)."""
    t = Tables(spark, small_dir)
    low = copynumber.gc_lowess(spark, small_dir).toPandas()
    bins = t.genome_bins.where("bin_set = '5k'").select("bin_id", "bin_no").toPandas()
    bad = set(t.bad_bins.where("bin_set = '5k'").toPandas()["bin_no"])
    arms = t.bin_gc.select("bin_id", "chrom_arm").toPandas()
    df = low.merge(bins, on="bin_id").merge(arms, on="bin_id", how="left")
    df["good"] = ~df["bin_no"].isin(bad)
    return df.sort_values(["sample_id", "bin_no"]).reset_index(drop=True)


def test_gc_lowess_equals_per_sample_fit(spark, small_dir, corrected):
    lap = copynumber.laplace_ratio(spark, small_dir).toPandas()
    gc = Tables(spark, small_dir).bin_gc.select("bin_id", "gc_content").toPandas()
    df = lap.merge(gc, on="bin_id", how="left")
    for sid, g in df.groupby("sample_id"):
        ok = g["gc_content"].notna()
        x = g.loc[ok, "gc_content"].to_numpy(float)
        y = np.log(g.loc[ok, "ratio"].to_numpy(float))
        want = pd.Series(np.exp(y - lowess_at(x, y, f=0.05, iters=3)), index=g.loc[ok, "bin_id"])
        got = corrected[corrected["sample_id"] == sid].set_index("bin_id")["lowratio"]
        assert got[~got.index.isin(want.index)].isna().all()
        assert np.allclose(got.loc[want.index].to_numpy(float), want.to_numpy(float), rtol=1e-9)


def test_noise_mad_brute_force(spark, small_dir, corrected):
    got = copynumber.noise_mad(spark, small_dir).toPandas().set_index("sample_id")
    for sid, g in corrected.groupby("sample_id"):
        v = g[g["good"] & g["lowratio"].notna()].sort_values("bin_no")["lowratio"].to_numpy(float)
        d = np.diff(v)
        assert got.loc[sid, "n_diffs"] == len(d)
        want = 1.4826 * _median(np.abs(d - _median(d))) / math.sqrt(2.0)
        assert math.isclose(got.loc[sid, "noise"], want, rel_tol=1e-9)


def test_arm_level_summary_brute_force(spark, small_dir, corrected):
    got = copynumber.arm_level_summary(spark, small_dir).toPandas().set_index(["sample_id", "chrom_arm"])
    use = corrected[corrected["good"] & corrected["lowratio"].notna()]
    want = use.groupby(["sample_id", "chrom_arm"])["lowratio"].agg(
        n_bins="size", median_log2=lambda s: _median(np.log2(s.to_numpy(float)))
    )
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got.loc[key, "n_bins"] == row["n_bins"]
        assert math.isclose(got.loc[key, "median_log2"], row["median_log2"], rel_tol=1e-9, abs_tol=1e-12)


def test_segment_means_brute_force(spark, small_dir, corrected):
    segs = copynumber.segment_index(spark, small_dir).toPandas()
    got = copynumber.segment_means(spark, small_dir).toPandas().set_index(["sample_id", "segnum"])
    good = corrected[corrected["good"]].copy()
    good["good_row"] = good.groupby("sample_id")["bin_no"].rank(method="first").astype(int)
    for _, s in segs.iterrows():
        g = good[(good["sample_id"] == s["sample_id"]) & good["good_row"].between(s["seg_start"], s["seg_end"])]
        v = np.log2(g["lowratio"].dropna().to_numpy(float))
        have = got.loc[(s["sample_id"], s["segnum"]), "seg_mean"]
        if len(v) == 0:
            assert pd.isna(have)
        else:
            assert math.isclose(have, float(v.mean()), rel_tol=1e-9, abs_tol=1e-12)


def test_read_length_deciles_within_rank_error(spark, small_dir):
    got = reads.read_length_quantiles_approx(spark, small_dir).toPandas().set_index("sample_id")
    sr = Tables(spark, small_dir).seq_reads.select("read_id", "sample_id", "read_length").toPandas()
    sr = sr.drop_duplicates("read_id").dropna(subset=["read_length"])
    for sid, g in sr.groupby("sample_id"):
        v = np.sort(g["read_length"].to_numpy())
        n = len(v)
        assert got.loc[sid, "n_reads"] == n
        for p, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            q = got.loc[sid, col]
            exact = math.ceil(p * n)
            lo, hi = np.searchsorted(v, q, "left") + 1, np.searchsorted(v, q, "right")
            assert lo <= hi, f"{col} is not a length of the sample"
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_site_count_within_relative_error(spark, small_dir):
    got = methylation.mod_site_count_approx(spark, small_dir).toPandas().set_index(["sample_id", "ref_build"])
    mc = Tables(spark, small_dir).mod_calls.select("sample_id", "ref_build", "chrom", "ref_pos", "strand").toPandas()
    want = mc.groupby(["sample_id", "ref_build"]).agg(
        n_calls=("chrom", "size"), n_sites=("chrom", lambda s: len(mc.loc[s.index, ["chrom", "ref_pos", "strand"]].drop_duplicates()))
    )
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got.loc[key, "n_calls"] == row["n_calls"]
        assert abs(got.loc[key, "n_sites_approx"] - row["n_sites"]) <= 0.05 * row["n_sites"]
