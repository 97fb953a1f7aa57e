"""Tables in buckets by read are joined without a shuffle."""

import pytest

from ploidy.operators import methylation as me
from ploidy.plans import methylation
from ploidy.sources import by_read
from ploidy.sources.tables import Tables
from ploidy.testing import diff_frames


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repair_join_of_bucketed_tables_has_no_exchange(spark, small_dir, tmp_path, no_broadcast):
    t = Tables(spark, small_dir)
    calls = by_read.write_by_read(t.mod_calls, "calls_by_read", f"{tmp_path}/calls", buckets=8)
    records = by_read.write_by_read(t.alignments, "records_by_read", f"{tmp_path}/records", "qname", buckets=8)
    try:
        found = me.repair_join(calls, records, by_read=True)
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        want = methylation.repair_join(spark, small_dir).toPandas()
        assert diff_frames(found.toPandas(), want) is None
        # another session only knows the files
        spark.sql("DROP TABLE calls_by_read")
        again = by_read.open_by_read(spark, "calls_again", f"{tmp_path}/calls", t.mod_calls.schema, buckets=8)
        found = me.repair_join(again, records, by_read=True)
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
        assert diff_frames(found.toPandas(), want) is None
    finally:
        for name in ("calls_by_read", "calls_again", "records_by_read"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
