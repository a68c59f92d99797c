"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours. Both keep the graph connected, and the
    number of steps grows with the logarithm of the longest path. Minima are aggregated
    before the join, so a node with very many neighbours needs no large group."""
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .where("node != other").distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.hash("node", "other").cast("long"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = stored(both.where("other > node").join(lowest, "node")
                       .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
                       .distinct(), "links")
        lowest = large.groupBy("node").agg(F.min("other").alias("low"))
        small = (large.join(lowest, "node").where("other != low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")))
        links = stored(small.unionByName(lowest.select("node", F.col("low").alias("other"))).distinct(), "links")
    return links.groupBy("node").agg(F.min("other").alias("component"))
