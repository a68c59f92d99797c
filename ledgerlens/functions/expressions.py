"""Column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounds whose number is a positive multiple of this are checkpoints, where
# consumption is settled and debt is assessed.
CHECKPOINT_EVERY = 10


def array_len(col: Column | str) -> Column:
    """Number of elements of an array column, 0 when the array or its parent is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.size(c), F.lit(0)).cast("int")


def distinct_nonnull_count(col: Column | str) -> Column:
    """Number of distinct non-null elements of an array column, 0 when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.size(F.array_compact(F.array_distinct(c))), F.lit(0)).cast("long")


def round_half_away(col: Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the magnitude)."""
    return F.round(col, scale)


def key_text(*cols: str | Column) -> Column:
    """Key values as text joined by '|'; integers print in plain decimal."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def is_checkpoint(numero: Column | str) -> Column:
    n = F.col(numero) if isinstance(numero, str) else numero
    return (n > 0) & (n % CHECKPOINT_EVERY == 0)


def checkpoint_of(numero: Column | str) -> Column:
    """The checkpoint whose ten-round window holds round ``numero`` (n-9..n)."""
    n = F.col(numero) if isinstance(numero, str) else numero
    return (F.ceil(n / F.lit(CHECKPOINT_EVERY)) * CHECKPOINT_EVERY).cast("int")


def exact_in(col: Column | str, values) -> Column:
    """Exact, case- and space-sensitive membership; null never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(list(values)), F.lit(False))
