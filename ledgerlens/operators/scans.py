"""Prefix scans that stay parallel when one tenant holds a large share of the rows.

A window partitioned only by tenant would put a hot tenant's rows into one task.
Here rows are cut into fixed-size chunks of the ordering column: a small table of
per-chunk maxima gives the prefix over earlier chunks, and the window inside a
chunk never holds more than one chunk's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def prefix_max_before(df: DataFrame, group: list[str], order: str, value: str,
                      out: str = "prefix_max", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same group with a smaller
    ``order`` (null when there are none). ``order`` must be unique within a group."""
    d = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    per_chunk = d.groupBy(*group, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(*group, "_chunk", F.max("_cmax").over(before).alias("_earlier"))
    inside = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inside", F.max(value).over(inside))
    d = d.join(per_chunk, [*group, "_chunk"], "left")
    return d.withColumn(out, F.greatest("_earlier", "_inside")).drop("_chunk", "_earlier", "_inside")
