"""Anti joins against many ids: a Bloom filter keeps most rows out of the shuffle."""

import pytest
from pyspark.sql import functions as F

from ploidy.operators import joins
from ploidy.plans import genome
from ploidy.testing import diff_frames


def test_filter_finds_every_id_and_few_others(spark):
    ids = spark.range(20_000).select(F.lit("S").alias("s"), F.col("id").cast("string").alias("q"))
    blocks = 20_000 * joins.BITS_PER_KEY // joins.FILTER_BITS + 1
    bloom = joins.bloom_blocks(ids, ["s", "q"], blocks)
    rows = spark.range(120_000).select(F.lit("S").alias("s"), F.col("id").cast("string").alias("q"), "id")
    found = rows.withColumn("_block", joins._filter_block(["s", "q"], blocks)).join(bloom, "_block", "left")
    for position in joins._filter_positions(["s", "q"]):
        found = found.where(joins._has_bit(position))
    counts = dict(found.groupBy(F.col("id") < 20_000).count().collect())
    assert counts[True] == 20_000 and counts.get(False, 0) < 1_000


@pytest.mark.parametrize("limit", [0, 10, 1_000])
def test_anti_join_is_the_same_on_every_path(spark, limit):
    rows = spark.createDataFrame([("a", str(i % 50), i) for i in range(200)] + [("b", "1", 1), (None, "1", 2), ("a", None, 3)], "s string, q string, n int")
    ids = spark.createDataFrame([("a", str(i)) for i in range(0, 50, 2)] + [("a", "0"), (None, "1"), ("c", "1")], "s string, q string")
    left = sorted(map(tuple, joins.anti_join(rows, ids, ["s", "q"], limit).collect()), key=str)
    assert left == sorted([("a", str(i % 50), i) for i in range(200) if i % 2] + [("b", "1", 1), (None, "1", 2), ("a", None, 3)], key=str)


def test_counts_are_the_same_without_broadcast_of_excluded_reads(spark, small_dir, monkeypatch):
    want = genome.cnv_bin_counts(spark, small_dir).toPandas()
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    found = genome.anti_duplex(spark, small_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "_words" in plan
    assert diff_frames(genome.cnv_bin_counts(spark, small_dir).toPandas(), want) is None
