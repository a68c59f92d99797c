"""Joining records that belong together through shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.tables import materialize


def linked_groups(links: DataFrame, member: str, value: str) -> DataFrame:
    """The smallest member that each member reaches through shared values: ``member``, ``leader``.

    Members with a common value belong together, and so do chains of them. In each pass a
    member takes the smallest leader found at its values, and then that leader's own leader,
    so reach about doubles each time. Leaders are aggregated per value, which makes a value
    shared by very many members as cheap as a rare one; no pairs of members are formed."""
    links = materialize(links.select(member, value).distinct(), "links")
    leaders = materialize(links.groupBy(member).agg(F.col(member).alias("leader")), "leaders")
    changed = True
    while changed:
        lowest = links.join(leaders, member).groupBy(value).agg(F.min("leader").alias("leader"))
        nearest = materialize(links.join(lowest, value).groupBy(member).agg(F.min("leader").alias("leader")), "leaders")
        above = nearest.select(F.col(member).alias("leader"), F.col("leader").alias("above"))
        after = materialize(nearest.join(above, "leader").select(member, F.col("above").alias("leader")), "leaders")
        changed = not after.join(leaders, [member, "leader"], "left_anti").isEmpty()
        leaders = after
    return leaders
