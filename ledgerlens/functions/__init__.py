"""Column expressions shared by the jobs (all JVM-side built-ins, no Python UDFs)."""

from ledgerlens.functions.expressions import (
    array_len, checkpoint_of, is_checkpoint, key_text, round_half_away, exact_in,
    distinct_nonnull_count,
)

__all__ = ["array_len", "checkpoint_of", "is_checkpoint", "key_text", "round_half_away",
           "exact_in", "distinct_nonnull_count"]
