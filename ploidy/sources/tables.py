"""Reading the cohort tables and the shared work folder.

Each table is one Parquet dataset under a base folder (``<base>/<name>.parquet``). Readers
only name the table; column pruning and predicate pushdown are left to the scan.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ALIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("qname", T.StringType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("time_slice", T.IntegerType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("rname", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("mapq", T.IntegerType()),
        T.StructField("cigar", T.StringType()),
        T.StructField("aln_score", T.IntegerType()),
    ]
)

READ_SCHEMA = T.StructType(
    [
        T.StructField("read_id", T.StringType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("read_length", T.LongType()),
        T.StructField("mean_qscore", T.DoubleType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

DUPLEX_SCHEMA = T.StructType(
    [
        T.StructField("pair_line", T.StringType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("time_slice", T.IntegerType()),
    ]
)

MOD_CALL_SCHEMA = T.StructType(
    [
        T.StructField("read_id", T.StringType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("ref_build", T.StringType()),
        T.StructField("chrom", T.StringType()),
        T.StructField("ref_pos", T.LongType()),
        T.StructField("strand", T.StringType()),
        T.StructField("mod_code", T.StringType()),
        T.StructField("call_prob", T.DoubleType()),
        T.StructField("is_primary", T.BooleanType()),
    ]
)

STREAM_SCHEMAS = {
    "alignments": ALIGNMENT_SCHEMA,
    "seq_reads": READ_SCHEMA,
    "duplex_pairs": DUPLEX_SCHEMA,
    "mod_calls": MOD_CALL_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one cohort table."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the cohort tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


_LOCAL_WORK: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (checkpoints, exports, cohort tables).

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only a local
    session without one gets a fresh temporary folder, which also becomes its checkpoint
    folder; a cluster session without a shared folder is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        key = sc.applicationId
        if key not in _LOCAL_WORK:
            _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="ploidy-work-")
            sc.setCheckpointDir(_LOCAL_WORK[key])
        base = _LOCAL_WORK[key]
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base.rstrip("/")


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work root for one run of a job."""
    root = work_root(spark)
    if root.startswith("/") and os.path.isdir(root):
        return tempfile.mkdtemp(prefix=f"{name}-", dir=root)
    import uuid

    return f"{root}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used after expensive grouped maps whose output feeds several branches, so a lost
    executor recomputes from the checkpoint instead of the whole plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
