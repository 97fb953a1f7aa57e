"""Session helpers: shipping the package to Python workers, and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ploidy`` importable in Python workers (grouped maps pickle functions by module).

    The package folder is zipped once per application and added with ``addPyFile``, so
    executors need nothing installed beyond PySpark, NumPy and pandas.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="ploidy-pkg-")
    archive = os.path.join(out_dir, "ploidy.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "ploidy") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


# Target bytes per shuffle partition and per scan split; both fit comfortably in one task's memory.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
SCAN_SPLIT_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """SQL settings for a cohort of ``input_bytes`` on a cluster with ``total_cores`` task slots.

    Shuffle partitions are sized so a partition holds about 256 MB of the largest input (never
    fewer than two waves of tasks); adaptive execution then merges small partitions and splits
    skewed ones, e.g. the pooled-normal sample that holds a large share of all records.
    """
    partitions = max(2 * total_cores, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, total_cores: int) -> None:
    """Set :func:`scale_settings` on a running session (runtime SQL settings only)."""
    for key, value in scale_settings(input_bytes, total_cores).items():
        spark.conf.set(key, value)
