"""Live jobs: several arrival batches, a restart from the checkpoint, and late pair lines."""

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

import ploidy.plans
from ploidy.operators import reads as rd
from ploidy.plans import genome
from ploidy.sources.tables import Tables
from ploidy.streaming import live as lv
from ploidy.streaming import monitor
from ploidy.testing import diff_frames

SQL = Path(ploidy.plans.__file__).parent / "sql"


def _split(src: str, dst_dir: str, parts: int, start: int = 0) -> None:
    """Copy a table into ``parts`` files of a live folder (rows in order)."""
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        pq.write_table(chunk, os.path.join(dst_dir, f"part-{start + i:04d}.parquet"))


def _live_base(small_dir: str, names, parts: int):
    base = tempfile.mkdtemp(prefix="ploidy-live-")
    for name in ("genome_bins", "sample_runs", "control_profile", "gene_catalog"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    for name in names:
        _split(os.path.join(small_dir, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"), parts)
    return base


def test_bin_counts_restart_and_late_pairs(spark, small_dir):
    base = _live_base(small_dir, ["alignments"], parts=4)
    os.makedirs(os.path.join(base, "duplex_pairs.parquet"))
    root = tempfile.mkdtemp(prefix="ploidy-live-run-")
    t = Tables(spark, base)
    csink = lv.LiveSink.under(root, "bins")
    dsink = lv.LiveSink.under(root, "duplex")
    src = lv.stream_table(spark, base, "alignments", max_files_per_trigger=1)
    lv.run_stream(src, lv.bin_partial(lambda: t.genome_bins, "5k"), csink)
    # a restart with nothing new must not count anything twice
    lv.run_stream(lv.stream_table(spark, base, "alignments", max_files_per_trigger=1), lv.bin_partial(lambda: t.genome_bins, "5k"), csink)
    assert len([d for d in os.listdir(csink.path) if d.startswith("batch_id=")]) == 4
    # pair lines arrive only after all records
    _split(os.path.join(small_dir, "duplex_pairs.parquet"), os.path.join(base, "duplex_pairs.parquet"), 2)
    lv.run_stream(lv.stream_table(spark, base, "duplex_pairs"), lv.duplex_partial, dsink)
    excl = lv.exclusion_list_from(lv.read_partials(spark, dsink, lv.DUPLEX_PARTIAL))
    got = lv.bin_counts_from(lv.read_partials(spark, csink, lv.BIN_PARTIAL), excl, t.genome_bins, "5k")
    want = genome.cnv_bin_counts(spark, small_dir)
    assert diff_frames(got.toPandas(), want.toPandas()) is None


def test_site_frequency_calls_split_across_batches(spark, small_dir):
    base = _live_base(small_dir, ["mod_calls"], parts=3)
    root = tempfile.mkdtemp(prefix="ploidy-live-run-")
    sink = lv.LiveSink.under(root, "calls")
    lv.run_stream(lv.stream_table(spark, base, "mod_calls", max_files_per_trigger=1), lv.call_partial, sink)
    _split(os.path.join(small_dir, "mod_calls.parquet"), os.path.join(base, "mod_calls.parquet"), 1, start=10)
    # the same calls listed again in a later file change nothing
    lv.run_stream(lv.stream_table(spark, base, "mod_calls", max_files_per_trigger=1), lv.call_partial, sink)
    got = lv.site_frequency_from(lv.read_partials(spark, sink, lv.CALL_PARTIAL))
    from ploidy.plans import methylation

    want = methylation.site_methylation_frequency(spark, small_dir)
    assert diff_frames(got.toPandas(), want.toPandas()) is None


def test_slice_counts_stream_equals_batch(spark, small_dir):
    base = _live_base(small_dir, ["seq_reads"], parts=3)
    from ploidy.plans import live, reads

    got = live.live_slice_counts(spark, base, root=tempfile.mkdtemp(prefix="ploidy-live-run-"))
    want = reads.slice_read_counts(spark, small_dir)
    assert diff_frames(got.toPandas(), want.toPandas()) is None


def test_reads_listed_again_are_written_once_and_late_ones_listed(spark, small_dir):
    from ploidy.plans import reads

    base = _live_base(small_dir, ["seq_reads"], parts=2)
    root = tempfile.mkdtemp(prefix="ploidy-live-run-")
    t = Tables(spark, base)
    sink = lv.LiveSink.under(root, "slices")
    for start in (10, 20):  # a restart, and then all reads once more
        lv.live_slice_counts(spark, base, t.sample_runs, sink, lists=root, max_files_per_trigger=1)
        _split(os.path.join(small_dir, "seq_reads.parquet"), os.path.join(base, "seq_reads.parquet"), 1, start=start)
    ids = spark.read.parquet(f"{root}/passing_ids").groupBy("sample_id", "slice").count().toPandas()
    counts = reads.slice_read_counts(spark, small_dir).where("n_pass > 0").select("sample_id", "slice", "n_pass").toPandas()
    assert sorted(ids.itertuples(index=False, name=None)) == sorted(counts.itertuples(index=False, name=None))
    late = rd.unseen_late_reads(lv.late_reads(spark, root), t.sample_runs)
    assert diff_frames(late.toPandas(), reads.unseen_late_reads(spark, small_dir).toPandas()) is None


def test_site_coverage_after_every_batch(spark, small_dir):
    base = _live_base(small_dir, ["mod_calls"], parts=3)
    root = tempfile.mkdtemp(prefix="ploidy-live-run-")
    lv.stream_site_frequency(spark, base, lv.LiveSink.under(root, "calls"), coverage=root, max_files_per_trigger=1)
    parts = [pq.read_table(f"{base}/mod_calls.parquet/part-{i:04d}.parquet").to_pandas() for i in range(3)]
    seen = {}
    for batch, part in enumerate(parts):
        for r in part.itertuples():
            seen.setdefault((r.sample_id, r.ref_build), {}).setdefault(batch, []).append((r.chrom, r.ref_pos, r.strand))
    rows = lv.site_coverage(spark, root).collect()
    assert len(rows) == sum(map(len, seen.values()))
    for r in rows:
        so_far = [site for batch, sites in seen[r.sample_id, r.ref_build].items() if batch <= r.batch_id for site in sites]
        assert r.n_calls == len(so_far) and abs(r.n_sites_approx / len(set(so_far)) - 1) < 0.04


def test_records_are_counted_when_their_bins_are_added_later(spark, small_dir):
    base = _live_base(small_dir, ["alignments", "duplex_pairs"], parts=2)
    t = Tables(spark, base)
    few = t.genome_bins.where("bin_set = '5k' and bin_no <= 200")
    sink = lv.LiveSink.under(tempfile.mkdtemp(prefix="ploidy-live-run-"), "bins")
    lv.live_bin_counts(spark, base, lambda: few, sink)
    excluded = lv.exclusion_list_from(lv.duplex_partial(t.duplex_pairs))
    got = lv.bin_counts_from(lv.read_partials(spark, sink, lv.BIN_PARTIAL), excluded, t.genome_bins, "5k")
    assert diff_frames(got.toPandas(), genome.cnv_bin_counts(spark, small_dir).toPandas()) is None


def test_withdrawn_gain_leaves_the_written_report(spark):
    path = tempfile.mkdtemp(prefix="ploidy-report-") + "/report"
    report = spark.createDataFrame([("001", 5, 9.5), ("1", 6, 8.0)], "sample_id string, bin_id long, ratio double")
    lv.write_report(report, ["001", "1"], path)
    lv.write_report(report.where("sample_id = 'none'"), ["001"], path)
    assert [tuple(r) for r in lv.read_report(spark, path, report.schema).collect()] == [("1", 6, 8.0)]


def _last_states(spark, root: str) -> list[tuple]:
    rows = monitor.read_states(spark, root).toPandas().sort_values("time_slice").groupby("sample_id").tail(1)
    return sorted(rows[["sample_id", "total_reads", "median_bincount", "n_gains"]].itertuples(index=False, name=None))


def test_read_lists_have_one_file_for_each_slice(spark, small_dir):
    from ploidy.plans import live

    root = Path(tempfile.mkdtemp(prefix="ploidy-live-run-"))
    live.live_slice_counts(spark, small_dir, root=str(root))
    files = list(root.glob("passing_ids/batch_id=*/sample_id=*/slice=*/*.parquet"))
    assert files and len(files) == len({f.parent for f in files})


def test_merged_partials_replace_their_batches(spark):
    path = tempfile.mkdtemp(prefix="ploidy-partials-")
    schema = "sample_id string, n long"
    for batch in range(5):
        rows = spark.createDataFrame([("001", 1), ("1", batch)], schema)
        for _ in range(2):  # written again, as after a failure
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch}")
            lv.merge_partials(spark, path, batch, rows.schema, lv.summed, every=2)
    os.makedirs(f"{path}/merged=0-7")  # left by a failed write
    folders = lv.partial_folders(spark, path)
    assert [os.path.basename(f) for f in folders] == ["merged=0-3", "batch_id=4"]
    got = lv.summed(spark.read.schema(schema).parquet(*folders))
    assert sorted(map(tuple, got.collect())) == [("001", 5), ("1", 10)]
