"""Running a plain Python function over Arrow batches of a DataFrame, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ploidy.session import ship_package

# Rows handed to the function at once; bounds a worker's memory when texts are long.
ROWS = 512
# Bytes of text handed over at once to functions that are faster on many texts.
TEXT_BYTES = 4_000_000


def slices_by_size(batch: pa.RecordBatch, column: str | int, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` takes less than ``size`` bytes, apart from the first row of each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def map_rows(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = ROWS, sized: str | None = None) -> DataFrame:
    """Apply ``function`` to slices of at most ``rows`` rows of every partition, or by the bytes in column ``sized``."""
    ship_package(df.sparkSession)

    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = slices_by_size(batch, sized) if sized else (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
            yield from map(function, parts)

    return df.mapInArrow(over_partition, schema)


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` without the columns in ``drop`` and with further ones at the end."""
    kept = [n for n in batch.schema.names if n not in drop]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns.values()], names=[*kept, *columns])


def is_held_out(key: Column, folds: int = 5) -> Column:
    """True for the fold that no model learns from: CRC-32 of the key as text, modulo ``folds``, is 0 (null: as '')."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == 0
