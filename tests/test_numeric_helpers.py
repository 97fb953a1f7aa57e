"""NumPy-level helpers checked against independent models and planted signals."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ploidy.functions.lowess import lowess_at, lowess_sorted
from ploidy.functions.segmentation import cbs, merge_short, robust_noise, sd_undo, smooth_outliers


def _naive_lowess_point(x, y, xs, ns):
    """Local linear fit at xs with tricube weights over the ns nearest points (no robustness)."""
    d = np.abs(x - xs)
    h = np.sort(d)[ns - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0) if h > 0 else (d == 0).astype(float)
    W = w.sum()
    mx = (w * x).sum() / W
    my = (w * y).sum() / W
    sxx = (w * (x - mx) ** 2).sum()
    if sxx <= 0:
        return my
    b = (w * (x - mx) * (y - my)).sum() / sxx
    return my + b * (xs - mx)


def test_lowess_reproduces_a_line():
    x = np.linspace(0.3, 0.6, 400)
    y = 2.0 * x - 1.0
    fit = lowess_sorted(x, y, f=0.05, iters=3)
    assert np.allclose(fit, y, atol=1e-9)


def test_lowess_matches_local_linear_model_without_robustness():
    rng = np.random.default_rng(1)
    x = np.sort(rng.uniform(0.3, 0.6, 300))
    y = np.sin(8 * x) + rng.normal(0, 0.05, 300)
    fit = lowess_sorted(x, y, f=0.2, iters=0, delta=0.0)
    ns = int(0.2 * 300)
    naive = np.array([_naive_lowess_point(x, y, xi, ns) for xi in x])
    assert np.max(np.abs(fit - naive)) < 0.02


def test_lowess_any_order_and_ties():
    x = np.array([0.5, 0.4, 0.5, 0.3, 0.45, 0.35, 0.5, 0.42])
    y = np.array([1.0, 2.0, 1.2, 3.0, 1.5, 2.5, 1.1, 1.8])
    a = lowess_at(x, y, f=0.8, iters=3)
    order = np.argsort(x, kind="mergesort")
    b = lowess_sorted(x[order], y[order], f=0.8, iters=3)
    assert np.allclose(a[order], b)
    assert a[0] == a[2] == a[6]


def test_lowess_robust_to_one_outlier():
    x = np.linspace(0, 1, 200)
    y = x + np.random.default_rng(7).normal(0, 0.01, 200)
    y[100] = 50.0
    fit = lowess_sorted(x, y, f=0.3, iters=3)
    assert abs(fit[100] - x[100]) < 0.05


def test_noise_scale_of_gaussian_steps():
    rng = np.random.default_rng(2)
    v = rng.normal(0, 0.2, 20000)
    assert abs(robust_noise(v) - 0.2) < 0.01


def test_smoothing_pulls_single_outlier_only():
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.1, 300)
    x[50] = 5.0
    x[200], x[201] = 3.0, 3.0  # a pair is a real feature, not an outlier
    out = smooth_outliers(x, sd=0.1)
    assert out[50] < 1.0
    assert out[200] == 3.0 and out[201] == 3.0
    assert np.array_equal(np.delete(out, 50), np.delete(x, 50))


def test_cbs_finds_planted_step():
    rng = np.random.default_rng(4)
    x = np.concatenate([np.zeros(60), np.full(60, 0.8)]) + rng.normal(0, 0.1, 120)
    segs = cbs(x, alpha=0.02, nperm=1000, seed=25)
    assert len(segs) == 2
    assert abs(segs[0][1] - 60) <= 2
    assert segs[0][0] == 0 and segs[-1][1] == 120


def test_cbs_finds_planted_focal_gain():
    rng = np.random.default_rng(5)
    x = rng.normal(0, 0.1, 150)
    x[70:80] += 1.0
    segs = cbs(x, seed=25)
    bounds = [s for s, _ in segs] + [segs[-1][1]]
    assert any(abs(b - 70) <= 1 for b in bounds) and any(abs(b - 80) <= 1 for b in bounds)


def test_cbs_false_split_rate_on_noise():
    splits = 0
    for k in range(40):
        x = np.random.default_rng(100 + k).normal(0, 1, 60)
        splits += len(cbs(x, alpha=0.02, nperm=200, seed=k)) > 1
    assert splits <= 5


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(-2, 2, allow_nan=False), min_size=1, max_size=60), st.integers(0, 1000))
def test_cbs_segments_tile_the_input(vals, seed):
    segs = cbs(np.array(vals), nperm=50, seed=seed)
    assert segs[0][0] == 0 and segs[-1][1] == len(vals)
    assert all(a[1] == b[0] for a, b in zip(segs, segs[1:]))
    assert all(e - s >= 1 for s, e in segs)


def _seg(arm, start, end, mean):
    return {"chrom_arm": arm, "loc_start": start * 10, "loc_end": end * 10, "num_mark": end - start + 1,
            "seg_mean": mean, "seg_start": start, "seg_end": end}


def test_short_segment_equal_gap_merges_right():
    values = np.array([0.0] * 5 + [0.5] * 2 + [1.0] * 5)
    segs = [_seg("1p", 1, 5, 0.0), _seg("1p", 6, 7, 0.5), _seg("1p", 8, 12, 1.0)]
    out = merge_short(segs, values, noise=0.01, min_width=4)
    assert [(s["seg_start"], s["seg_end"]) for s in out] == [(1, 5), (6, 12)]


def test_short_first_segment_merges_right_across_arms():
    values = np.array([0.3, 0.3] + [1.0] * 6)
    segs = [_seg("1p", 1, 2, 0.3), _seg("1q", 3, 8, 1.0)]
    out = merge_short(segs, values, noise=0.01, min_width=4)
    # the neighbour absorbs the short segment and keeps its own arm
    assert len(out) == 1 and out[0]["chrom_arm"] == "1q" and (out[0]["seg_start"], out[0]["seg_end"]) == (1, 8)


def test_short_segment_alone_on_its_arm_merges_left():
    values = np.array([0.0] * 5 + [2.0] * 2 + [0.0] * 5)
    segs = [_seg("1q", 1, 5, 0.0), _seg("2p", 6, 7, 2.0), _seg("2q", 8, 12, 0.0)]
    out = merge_short(segs, values, noise=0.01, min_width=4)
    assert [(s["chrom_arm"], s["seg_start"], s["seg_end"]) for s in out] == [("1q", 1, 7), ("2q", 8, 12)]
    assert out[0]["num_mark"] == 7


def test_merged_segments_reach_min_width():
    rng = np.random.default_rng(6)
    values = rng.normal(0, 0.3, 100)
    bounds = [0, 3, 5, 20, 22, 23, 50, 51, 100]
    segs = [_seg("1p", a + 1, b, float(values[a:b].mean())) for a, b in zip(bounds, bounds[1:])]
    out = merge_short(segs, values, noise=0.1, min_width=4)
    assert all(s["num_mark"] >= 4 for s in out)
    assert out[0]["seg_start"] == 1 and out[-1]["seg_end"] == 100
    assert sum(s["num_mark"] for s in out) == 100


def test_sd_undo_smallest_gap_first_then_retest():
    values = np.array([0.0] * 4 + [0.05] * 4 + [0.2] * 4 + [1.0] * 4)
    segs = [_seg("1p", 1, 4, 0.0), _seg("1p", 5, 8, 0.05), _seg("1p", 9, 12, 0.2), _seg("1p", 13, 16, 1.0)]
    out = sd_undo(segs, values, noise=0.4, undo=0.5)  # limit 0.2
    assert [(s["seg_start"], s["seg_end"]) for s in out] == [(1, 12), (13, 16)]
    assert abs(out[0]["seg_mean"] - values[:12].mean()) < 1e-12


def test_sd_undo_keeps_arms_apart():
    values = np.zeros(8)
    segs = [_seg("1p", 1, 4, 0.0), _seg("1q", 5, 8, 0.0)]
    assert len(sd_undo(segs, values, noise=1.0)) == 2


def test_scale_settings_partition_count():
    from ploidy.session import scale_settings

    small = scale_settings(10 * 1024**2, total_cores=64)
    assert small["spark.sql.shuffle.partitions"] == "128"
    big = scale_settings(100 * 1024**4, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
