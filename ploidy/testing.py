"""Comparison helpers shared by the test suites: run reference SQL in DuckDB and compare frames."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

TABLES = (
    "sample_runs", "seq_reads", "duplex_pairs", "alignments", "mod_calls", "chrom_sizes", "genome_bins",
    "bin_gc", "bad_bins", "control_profile", "gene_catalog", "probes",
)


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every cohort table of ``base`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value // 1000 if v.tzinfo else v.value // 1000
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as tuples of the given columns, doubles rounded to 6 places, sorted."""
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in r))


def diff_frames(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, rel_tol: float = 1e-6) -> str | None:
    """None when both frames hold the same rows (order ignored, doubles compared with tolerance)."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in oracle_pdf.columns]
    if missing:
        return f"oracle lacks columns {missing}"
    a, b = normalise(spark_pdf, cols), normalise(oracle_pdf, cols)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-6):
                    continue
            return f"first differing row: {ra} vs {rb}"
    return None
