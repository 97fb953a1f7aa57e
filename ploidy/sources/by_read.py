"""Tables dealt to buckets by sample and read, for jobs that bring together what belongs to one read.

Alignments and modification calls that are written once in this way meet without a shuffle in every
later join or count by read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Buckets of a table; one holds about 200 MB of a table of 100 GB.
BUCKETS = 512


def write_by_read(df: DataFrame, name: str, path: str, read: str = "read_id", buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` as table ``name`` at ``path``, a file for each bucket, and return the table.

    ``name`` is registered in the session's catalog; neither it nor ``path`` may exist yet. Tables that
    are to be joined need the same number of buckets.
    """
    dealt = df.repartition(buckets, "sample_id", read)
    dealt.write.format("parquet").bucketBy(buckets, "sample_id", read).sortBy("sample_id", read).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def open_by_read(spark: SparkSession, name: str, path: str, schema: T.StructType, read: str = "read_id", buckets: int = BUCKETS) -> DataFrame:
    """Register a table that another session has written with :func:`write_by_read`."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    place = path.replace("'", r"\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (sample_id, `{read}`) SORTED BY (sample_id, `{read}`) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return spark.table(name)
