"""Column expressions shared by the operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters for whole-word gene matching: letters, decimal digits and underscore.
WORD_CLASS = r"[\p{L}\p{Nd}_]"
NON_WORD_CLASS = r"[^\p{L}\p{Nd}_]"

# SAM flag bits used by the jobs.
FLAG_UNMAPPED = 4
FLAG_SECONDARY = 256
FLAG_SUPPLEMENTARY = 2048

AUTOSOMES = [f"chr{i}" for i in range(1, 23)]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def has_flag(flag: str | Column, bit: int) -> Column:
    return (col_(flag).bitwiseAND(F.lit(bit))) != 0


def is_mapped(flag: str | Column = "flag") -> Column:
    return ~has_flag(flag, FLAG_UNMAPPED)


def half_round(c: str | Column) -> Column:
    """Round a double to the nearest IEEE 754 binary16 value, ties to even.

    The spacing of half-precision values in the binade of ``x`` is
    ``2^(max(e, -14) - 10)`` with ``e = floor(log2|x|)``; below ``2^-14`` the spacing
    is the subnormal step ``2^-24``. ``e`` is corrected by one step either way because
    ``log2`` of an exact power of two may land just below the integer. Zero and null
    pass through; values above 65504 are outside the half range and not handled.
    """
    x = col_(c)
    ax = F.abs(x)
    e0 = F.floor(F.log2(ax))
    e1 = F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= ax, e1 + 1).otherwise(e1)
    ulp = F.pow(F.lit(2.0), F.greatest(e, F.lit(-14)) - 10)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x == 0, F.lit(0.0)).otherwise(F.rint(x / ulp) * ulp)


def second_field(line: str | Column) -> Column:
    """Second field of a pair line after trimming, fields separated by runs of spaces."""
    parts = F.split(strip_ws(line), " +")
    return F.when(F.size(parts) >= 2, F.try_element_at(parts, F.lit(2)))


def chrom_number(text: str | Column) -> Column:
    """Chromosome number of a chromosome or arm label: X is 23, Y is 24, others null.

    The label loses a leading ``chr`` and is cut at the first ``_``.
    """
    t = F.regexp_replace(F.regexp_replace(col_(text), "^chr", ""), "_.*$", "")
    return (
        F.when(t == "X", F.lit(23))
        .when(t == "Y", F.lit(24))
        .when(t.rlike("^[0-9]+$"), t.try_cast("int"))
    )


def elapsed_seconds(ts: str | Column, origin: str | Column) -> Column:
    """Seconds from ``origin`` to ``ts`` with microsecond precision."""
    return (F.unix_micros(col_(ts)) - F.unix_micros(col_(origin))) / F.lit(1_000_000.0)


def slice_seconds(runtime_hours: str | Column, n_slices: str | Column) -> Column:
    """Whole seconds per time slice of a run; null when the run has no slices."""
    n = col_(n_slices)
    return F.when(n >= 1, F.floor(col_(runtime_hours) * 3600.0 / n).cast("bigint"))
