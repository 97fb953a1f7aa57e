"""Run folders to cohort counts, against a plain count of the same lines."""

import tempfile
from collections import Counter

import pandas as pd

from ploidy.plans import folders
from ploidy.sources.tables import Tables


def test_counts_equal_a_plain_count(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ploidy-folders-") + "/tables"
    got = folders.run_folders_to_cohort(spark, small_dir, out).toPandas()
    t = Tables(spark, small_dir)
    runs, bins = t.run_folders.toPandas().set_index("sample_id"), t.genome_bins.toPandas()
    rejected = {r.sample_id for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected and set(got["sample_id"]) == set(runs.index) - rejected
    starts, records, drop = {}, [], set()
    for r in t.folder_lines.where("line not like '@%'").collect():
        f = r.line.split("\t")
        if r.kind == "pairs":
            drop.add((r.sample_id, r.line.split(" ")[1]))
        elif len(f) >= 11:
            tags = {x[:2]: x[5:] for x in f[11:]}
            if r.kind == "reads":
                starts.setdefault((r.sample_id, f[0]), []).append(pd.Timestamp(tags["st"]))
            else:
                records.append((r.sample_id, f[0], f[2], int(f[3]) - 1, int(f[4]), int(tags.get("AS", -1))))
    places = {key: g.sort_values("start") for key, g in bins.groupby(["bin_set", "chrom"])}
    want = Counter()
    for sample, name, chrom, at, quality, score in records:
        if sample in rejected or (sample, name) in drop or quality < 1 or score < 120:
            continue
        window = runs.loc[sample, "timepoints"].strip()
        if window != "all":
            low, high = map(float, window.split(","))
            begun = pd.Timestamp(runs.loc[sample, "run_start"]).tz_localize(None)
            if not any(low <= (s.tz_localize(None) - begun).total_seconds() / 60 < high for s in starts.get((sample, name), [])):
                continue
        for kind in ("5k", "50k"):
            if (kind, chrom) in places:
                g = places[kind, chrom]
                i = g["start"].searchsorted(at, "right") - 1
                if i >= 0 and at < g["end"].iloc[i]:
                    want[sample, int(g["bin_id"].iloc[i])] += 1
    found = {(s, b): n for s, b, n in got[["sample_id", "bin_id", "bincount"]].itertuples(index=False) if n}
    assert found == dict(want) and len(got) == (len(runs) - len(rejected)) * len(bins)


def test_parts_that_arrive_one_by_one_give_the_same_counts(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    lines = t.folder_lines.orderBy("line_id").toPandas()
    parts = list(lines.groupby(["time_slice", "sample_id", "kind"]))

    def arrive(some):
        for (time_slice, sample, kind), own in some:
            place = tmp_path / "runs" / sample / kind
            place.mkdir(parents=True, exist_ok=True)
            (tmp_path / "whole").write_text("\n".join(own.line) + "\n")
            (tmp_path / "whole").rename(place / f"part{time_slice}.sam")

    root = str(tmp_path / "state")
    for some in (parts[: len(parts) // 2], parts[len(parts) // 2 :]):  # the second run starts from the first one's checkpoint
        arrive(some)
        folders.follow_run_folders(spark, str(tmp_path / "runs"), t.run_folders, t.genome_bins, root, files_at_once=len(parts) // 3)
    got = folders.counts_so_far(spark, root, t.run_folders, t.genome_bins).select("sample_id", "bin_id", "bincount").toPandas()
    out = str(tmp_path / "tables")
    want = folders.run_folders_to_cohort(spark, small_dir, out).where("bin_set = '5k'").select("sample_id", "bin_id", "bincount").toPandas()
    order = ["sample_id", "bin_id"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), want.sort_values(order, ignore_index=True))
    usable = {r.sample_id for r in spark.read.parquet(f"{out}/stats").select("sample_id").distinct().collect()}
    bad = spark.read.parquet(f"{root}/quarantine/data").toPandas()
    assert sorted(bad.line[bad.sample_id.isin(usable)]) == sorted(r.line for r in spark.read.parquet(f"{out}/quarantine").collect())


def test_arm_calls_follow_level_and_noise(spark, mid_dir):
    from ploidy.plans import copynumber

    rows = copynumber.arm_gain_loss_calls(spark, mid_dir).toPandas()
    assert len(rows)
    for r in rows.itertuples():
        want = "neutral" if abs(r.median_log2) < 0.5 * r.noise or r.median_log2 == 0 else "gain" if r.median_log2 > 0 else "loss"
        assert r.call == (want if r.noise >= 1e-6 else None)
