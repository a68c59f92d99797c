"""Deletes that follow references from any table to the rows that depend on it."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    """Rows of ``table`` (those that ``where`` picks) that point by ``columns`` at rows of
    ``parent``. They go with the parent, or keep it from being deleted if ``blocks``. ``name``
    is that of the dependants, which can be parents themselves, and ``key`` tells them apart."""

    name: str
    table: str
    parent: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    blocks: bool = False
    where: str = "true"


def dependants(tables: dict[str, DataFrame], root: str, roots: DataFrame, references: list[Reference]) -> dict[str, DataFrame]:
    """Everything that depends on ``roots``, directly or through other rows: for each reference
    its rows' key, with the key of the root in columns ``root_...``. References must come after
    those that lead to their parents; nothing is followed beyond blocking rows."""
    marks = [F.col(c).alias(f"root_{c}") for c in roots.columns]
    found = {root: roots.select("*", *marks)}
    for ref in references:
        if ref.parent not in found or any(r.name == ref.parent and r.blocks for r in references):
            continue
        rows = tables[ref.table].where(ref.where).select(*dict.fromkeys([*ref.key, *ref.columns]))
        parents = found[ref.parent].select(*ref.columns, *[f"root_{c}" for c in roots.columns]).distinct()
        found[ref.name] = rows.join(parents, list(ref.columns)).distinct()
    return found


def delete_with_dependants(tables: dict[str, DataFrame], root: str, roots: DataFrame,
                           references: list[Reference]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Decide every root on its own; returns one row per root with ``blocked`` and a count for
    each reference, and the tables without what was deleted. Repeated rows count once."""
    found = dependants(tables, root, roots, references)
    keys = roots.columns
    report = roots
    for ref in references:
        counts = found[ref.name].groupBy([F.col(f"root_{c}").alias(c) for c in keys]).agg(
            F.count_distinct(F.struct(*ref.key)).alias(ref.name))
        report = report.join(counts, keys, "left")
    report = report.select(*keys, *[F.coalesce(ref.name, F.lit(0)).alias(ref.name) for ref in references])
    report = report.withColumn("blocked", reduce(lambda a, b: a | b, [F.col(r.name) > 0 for r in references if r.blocks], F.lit(False)))
    free = report.where("not blocked").select(*[F.col(c).alias(f"root_{c}") for c in keys])
    left = {**tables, root: tables[root].join(free.toDF(*keys), keys, "left_anti")}
    for ref in references:
        if not ref.blocks:
            gone = found[ref.name].join(free, free.columns, "left_semi").select(*ref.key).distinct()
            left[ref.table] = left[ref.table].join(gone, list(ref.key), "left_anti")
    return report, left
