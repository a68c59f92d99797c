"""Admission of rows in order, where several columns must each stay unique.

A row is refused if an admitted row before it has one of its values; a refused row blocks no
value. So neither keeping the first row of each value nor a window gives the right rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.tables import materialize


def admit_in_order(rows: DataFrame, order: str, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Admit ``rows`` as if one at a time by ``order`` (unique); returns the admitted ones and
    the refused ones with ``clave``, the first of ``keys`` that was taken. Keys are not null.

    In each round, rows that are the first waiting ones for all their values are admitted, and
    then all rows that share a value with them are refused. Most rows share none and are done
    after the first round; the number of rounds is that of the longest chain of rows that free
    each other's values. A value that many rows share needs only its smallest ``order``."""
    waiting, admitted, refused = materialize(rows, "admission"), [], []
    while True:
        marked = waiting
        for key in keys:
            marked = marked.join(waiting.groupBy(key).agg(F.min(order).alias(f"_{key}")), key)
        first = reduce(lambda a, b: a & b, [F.col(f"_{key}") == F.col(order) for key in keys])
        marked = materialize(marked.withColumn("_first", first), "admission")
        done = marked.where("_first").select(*rows.columns)
        admitted.append(done)
        rest = marked.where("not _first").select(*rows.columns)
        for key in keys:
            rest = rest.join(done.select(key, F.lit(key).alias(f"_{key}")), key, "left")
        rest = materialize(rest.withColumn("clave", F.coalesce(*[f"_{key}" for key in keys])), "admission").select(*rows.columns, "clave")
        refused.append(rest.where("clave is not null"))
        waiting = rest.where("clave is null").drop("clave")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, admitted), reduce(DataFrame.unionByName, refused)
