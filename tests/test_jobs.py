"""Job-level properties: physical plans, sorted export, cohort upsert and the methylation classifier."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ploidy.operators import alignments as al
from ploidy.operators import methylation as me
from ploidy.plans import genome
from ploidy.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bin_counts_plan_has_no_nested_loop_and_prunes_scan(spark, mid_dir):
    t = Tables(spark, mid_dir)
    df = al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, "5k")
    df.count()
    plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(mapq), IsNotNull(aln_score), GreaterThanOrEqual(mapq,1), GreaterThanOrEqual(aln_score,120)" in plan
    # the alignment scan reads only the columns the count needs
    assert "ReadSchema: struct<qname:string,sample_id:string,rname:string,pos:bigint,mapq:int,aln_score:int>" in plan


def test_focal_report_plan_has_no_cartesian(spark, mid_dir):
    from ploidy.plans import focal

    df = focal.focal_amplification_report(spark, mid_dir)
    plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_coordinate_sorted_export_is_ordered(spark, small_dir):
    df = genome.coordinate_sort(spark, small_dir).toPandas()
    for sid, g in df.groupby("sample_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        keys = list(zip(g["rname"] == "*", g["rname"], g["pos"], g["flag"], g["qname"]))
        assert keys == sorted(keys)


def test_cohort_upsert_replaces_one_sample_only(spark, small_dir):
    t = Tables(spark, small_dir)
    counts = al.cnv_bin_counts(t.alignments, t.duplex_pairs, t.genome_bins, "5k").withColumn("bin_set", F.lit("5k"))
    table = os.path.join(tempfile.mkdtemp(prefix="ploidy-cohort-"), "cohort")
    samples = [r.sample_id for r in counts.select("sample_id").distinct().collect()]
    for s in reversed(samples):
        genome.merge_cohort_counts(counts.where(F.col("sample_id") == s), table)
    first = spark.read.parquet(table)
    assert first.count() == counts.count()
    # re-run one sample with different values: only its rows change
    changed = counts.where(F.col("sample_id") == samples[0]).withColumn("bincount", F.col("bincount") + 1)
    genome.merge_cohort_counts(changed, table)
    genome.merge_cohort_counts(changed, table)
    after = spark.read.parquet(table)
    assert after.count() == counts.count()
    assert after.where(F.col("sample_id") == samples[0]).agg(F.sum("bincount")).first()[0] == changed.agg(F.sum("bincount")).first()[0]
    others = after.where(F.col("sample_id") != samples[0]).agg(F.sum("bincount")).first()[0]
    assert others == counts.where(F.col("sample_id") != samples[0]).agg(F.sum("bincount")).first()[0]


def test_classifier_held_out_accuracy(spark):
    # made-up probe states: two classes with different methylation patterns plus noise
    rng = np.random.default_rng(11)
    n_probes, rows, labels = 200, [], []
    pattern = {"alpha": rng.random(n_probes) < 0.5, "beta": rng.random(n_probes) < 0.5}
    for i in range(40):
        label = "alpha" if i % 2 else "beta"
        sid = f"S{i:03d}"
        labels.append((sid, label, i < 30))
        flips = rng.random(n_probes) < 0.15
        for p in range(n_probes):
            rows.append((sid, "t2t", f"cg{p:08d}", bool(pattern[label][p] ^ flips[p])))
    states = spark.createDataFrame(rows, "sample_id string, ref_build string, probe_id string, methylated boolean")
    lab = spark.createDataFrame(labels, "sample_id string, label string, train boolean")
    train = lab.where("train").select("sample_id", "label")
    centroids = me.train_centroids(states, train)
    pred = me.classify(states.join(lab.where("not train").select("sample_id"), "sample_id"), centroids)
    joined = pred.join(lab, "sample_id").toPandas()
    assert len(joined) == 10
    assert (joined["predicted_class"] == joined["label"]).mean() >= 0.9


def test_duplex_pairs_same_for_any_bucket_width(spark, small_dir):
    from ploidy.operators import reads as rd
    from ploidy.testing import diff_frames

    reads = Tables(spark, small_dir).seq_reads
    whole = rd.duplex_candidate_pairs(reads, bucket_s=10**9).toPandas()
    for width in (7, 60, 600):
        split = rd.duplex_candidate_pairs(reads, bucket_s=width).toPandas()
        assert diff_frames(split, whole) is None, width
    assert len(whole) > 0


def test_written_runs_equal_the_jobs(spark, small_dir):
    from ploidy.plans import focal, methylation
    from ploidy.testing import diff_frames

    out = os.path.join(tempfile.mkdtemp(prefix="ploidy-runs-"), "run")
    genome.write_bin_count_run(spark, small_dir, f"{out}/bins")
    for bin_set in ("5k", "50k"):
        got = spark.read.parquet(f"{out}/bins/counts/bin_set={bin_set}")
        want = genome.cnv_bin_counts(spark, small_dir, bin_set)
        assert diff_frames(got.select(*want.columns).toPandas(), want.toPandas()) is None
        got = spark.read.parquet(f"{out}/bins/stats/bin_set={bin_set}")
        want = genome.cnv_bin_stats(spark, small_dir, bin_set)
        assert diff_frames(got.select(*want.columns).toPandas(), want.toPandas()) is None

    focal.write_focal_run(spark, small_dir, f"{out}/focal")
    pairs = [
        ("report", focal.focal_amplification_report(spark, small_dir)),
        ("lost_important_bins", focal.lost_important_bins(spark, small_dir)),
        ("flanks", focal.focal_flanks(spark, small_dir)),
    ]
    for name, want in pairs:
        got = spark.read.parquet(f"{out}/focal/{name}")
        assert diff_frames(got.select(*want.columns).toPandas(), want.toPandas()) is None, name
    counts = spark.read.parquet(f"{out}/focal/report_counts").toPandas().set_index("sample_id")["n_reported"]
    report = focal.focal_amplification_report(spark, small_dir).toPandas()
    assert counts.sum() == len(report)
    assert set(counts.index) == {r.sample_id for r in Tables(spark, small_dir).alignments.select("sample_id").distinct().collect()}

    methylation.write_probe_states(spark, small_dir, f"{out}/probe_states")
    want = methylation.methylation_probe_states(spark, small_dir)
    got = spark.read.parquet(f"{out}/probe_states")
    assert diff_frames(got.select(*want.columns).toPandas(), want.toPandas()) is None


def test_sample_ids_that_look_like_numbers_stay_apart(spark, small_dir):
    import os
    import tempfile

    from pyspark.sql import functions as F

    base = tempfile.mkdtemp(prefix="ploidy-ids-")
    for name in os.listdir(small_dir):
        if name != "alignments.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(base, name))
    ids = F.when(F.col("sample_id") == "PN-0000", "001").otherwise("1")
    records = spark.read.parquet(os.path.join(small_dir, "alignments.parquet")).withColumn("sample_id", ids)
    records.write.parquet(os.path.join(base, "alignments.parquet"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = genome.coordinate_sort(spark, base).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for df in (ranked, genome.ingest_alignments(spark, base).toPandas(), genome.cohort_bin_counts_upsert(spark, base).toPandas()):
        assert set(df["sample_id"]) == {"001", "1"}
    for _, rows in ranked.groupby("sample_id"):
        assert sorted(rows["rank"]) == list(range(1, len(rows) + 1))
        mapped = rows[rows["rname"] != "*"].sort_values("rank")
        assert mapped[["rname", "pos", "flag", "qname"]].apply(tuple, axis=1).is_monotonic_increasing


def test_profile_has_every_good_bin(spark, small_dir):
    from ploidy.plans import copynumber

    got = copynumber.copy_number_profile(spark, small_dir).toPandas()
    good = genome.anti_bad_bins(spark, small_dir).count()
    assert (got.groupby("sample_id")["bin_id"].nunique() == good).all() and got["seg_value"].notna().all()


def test_gene_names_may_end_in_a_sign(spark):
    from ploidy.operators import focal as fc

    control = spark.createDataFrame([(1, "[HLA-A*,XYZ]"), (2, "HLA-A"), (3, "HLA-A*1")], "bin_id long, gene string")
    names = spark.createDataFrame([("HLA-A*",)], "gene string")
    assert {r.bin_id for r in fc.flag_genes(control, names).where("is_important").collect()} == {1}
