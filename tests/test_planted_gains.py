"""Copy-number jobs on a cohort made for the test: even depth, one gained stretch and one odd bin."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ploidy.plans import copynumber

ARM, FIRST, GAINED, ODD_BIN = "3q", 40, 60, 15


@pytest.fixture(scope="module")
def planted(small_dir, tmp_path_factory):
    """The folder, and the good bins of the arm in order. Bins FIRST to FIRST + GAINED have twice the depth."""
    folder = tmp_path_factory.mktemp("planted")
    for name in ("genome_bins", "bin_gc", "bad_bins", "duplex_pairs"):
        os.symlink(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    bins = pq.read_table(f"{small_dir}/genome_bins.parquet").to_pandas().query("bin_set == '5k'")
    bins = bins.merge(pq.read_table(f"{small_dir}/bin_gc.parquet").to_pandas(), on="bin_id").sort_values("bin_no")
    bad = pq.read_table(f"{small_dir}/bad_bins.parquet").to_pandas().query("bin_set == '5k'").bin_no
    arm = bins[(bins.chrom_arm == ARM) & ~bins.bin_no.isin(bad) & bins.gc_content.notna()].reset_index(drop=True)
    depth = np.random.default_rng(7).poisson(40, len(bins))
    depth[bins.bin_id.isin(arm.bin_id[FIRST : FIRST + GAINED])] *= 2
    depth[bins.bin_id == arm.bin_id[ODD_BIN]] = 400
    rows = bins.loc[bins.index.repeat(depth)]
    n = len(rows)
    pq.write_table(
        pa.table({
            "qname": [f"made-up-{i}" for i in range(n)], "sample_id": ["T1"] * n, "time_slice": pa.array([1] * n, pa.int32()), "flag": pa.array([0] * n, pa.int32()),
            "rname": rows.chrom.to_numpy(), "pos": rows.start.to_numpy() + 1, "mapq": pa.array([60] * n, pa.int32()), "cigar": ["100M"] * n, "aln_score": pa.array([500] * n, pa.int32()),
        }),
        folder / "alignments.parquet",
    )
    return str(folder), arm


def borders(segments, arm):
    """Places on the arm, counted in good bins, where its segments begin."""
    starts = {s: i for i, s in enumerate(arm.start)}
    return [starts[r.loc_start] for r in segments.sort_values("segnum").itertuples() if r.chrom_arm == ARM]


@pytest.mark.parametrize("job, slack", [(copynumber.cbs_segments, 2), (copynumber.segment_merge_short, 2), (copynumber.segment_sd_undo, 10)])
def test_segments_begin_and_end_with_the_gain(spark, planted, job, slack):
    folder, arm = planted
    segments = job(spark, folder).toPandas()
    found = borders(segments, arm)
    for edge in (FIRST, FIRST + GAINED):
        assert min(abs(b - edge) for b in found) <= slack
    inside = segments[(segments.chrom_arm == ARM) & (segments.loc_start >= arm.start[FIRST + 10]) & (segments.loc_end <= arm.start[FIRST + GAINED])]
    assert segments.num_mark.sum() > 4_000 and (inside.seg_mean > 0.6).all()
    if job is copynumber.segment_merge_short:
        assert segments.num_mark.min() >= 4
        assert segments[segments.chrom_arm == ARM].seg_mean.max() == pytest.approx(1, abs=0.15)


def test_single_odd_bins_are_smoothed_and_gains_are_not(spark, planted):
    folder, arm = planted
    rows = copynumber.smooth_outliers(spark, folder).toPandas().set_index("bin_id").loc[arm.bin_id]
    odd = rows.iloc[ODD_BIN]
    assert odd.log2 > 3 and odd.smoothed < 1
    gained = rows.iloc[FIRST + 1 : FIRST + GAINED - 1]
    assert (gained.smoothed == gained.log2).mean() > 0.95 and gained.smoothed.median() == pytest.approx(1, abs=0.15)
