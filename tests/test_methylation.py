"""Folding of modification calls: the same rows, however many tasks share them, and only where they are needed."""

from pyspark.sql import functions as F

from ploidy.operators import methylation as me
from ploidy.plans import methylation
from ploidy.sources.tables import Tables
from ploidy.testing import diff_frames


def test_no_task_folds_more_calls_than_allowed(spark, small_dir, monkeypatch):
    calls = Tables(spark, small_dir).mod_calls
    want = [f(calls).toPandas() for f in (me.collapse_mods, me.site_methylation_frequency)]
    monkeypatch.setattr(me, "CALLS_PER_TASK", 50)
    for keys in (me.READ_SITE, me.SITE):
        sizes = me.distinct_calls(calls, keys).groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert sizes.max() <= 2 * 50
    got = [f(calls).toPandas() for f in (me.collapse_mods, me.site_methylation_frequency)]
    assert [diff_frames(a, b) for a, b in zip(got, want)] == [None, None]


def test_only_calls_near_probes_are_folded_into_states(spark, small_dir, monkeypatch):
    t = Tables(spark, small_dir)
    # Made up: repeated calls, and calls without a place.
    nowhere = t.mod_calls.limit(20).withColumns({"chrom": F.lit(None).cast("string"), "ref_pos": F.lit(None).cast("long")})
    calls = t.mod_calls.unionByName(t.mod_calls.limit(50)).unionByName(nowhere)
    want = me.probe_states(me.collapse_mods(calls), t.probes).toPandas()
    near = me.calls_near_probes(calls, t.probes)
    assert 0 < near.count() < calls.count() and near.columns == calls.columns
    assert diff_frames(me.probe_states(me.collapse_mods(near), t.probes).toPandas(), want) is None
    plan = methylation.methylation_probe_states(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan[plan.index("REPARTITION_BY") :]
    # Nothing is chosen if that took a shuffle of all calls.
    monkeypatch.setattr(me, "BROADCAST_MAX_ROWS", 10)
    assert me.calls_near_probes(calls, t.probes) is calls
