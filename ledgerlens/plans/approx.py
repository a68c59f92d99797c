"""Approximate reports: bounded-memory sketches instead of exact distinct counts
and sorts, for tables too large to count exactly in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.messages import unique_messages

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (rank error about 1/accuracy of the group).
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.005


def approx_daily_active_senders(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct senders and exact distinct messages per UTC day."""
    m = messages.filter(F.col("timestamp").isNotNull() & F.col("remitente_alias").isNotNull())
    m = unique_messages(m, "timestamp", "remitente_alias")
    return m.groupBy(F.to_date("timestamp").alias("dia")).agg(
        F.approx_count_distinct("remitente_alias", rsd).cast("double").alias("remitentes_aprox"),
        F.count("*").alias("mensajes"))


def approx_top_senders(messages: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Senders with more than ``share`` of all messages.

    Per-alias counts are combined map-side, so the shuffle carries one row per
    alias and partition; the grand total is a scalar subquery over those counts."""
    m = unique_messages(messages.filter(F.col("remitente_alias").isNotNull()), "remitente_alias")
    counts = m.groupBy(F.col("remitente_alias").alias("alias")).agg(F.count("*").alias("mensajes_aprox"))
    total = counts.agg(F.sum("mensajes_aprox")).scalar()
    return counts.filter(F.col("mensajes_aprox") > F.lit(share) * total).select(
        "alias", "mensajes_aprox", (F.col("mensajes_aprox") / total).alias("share"))


def approx_balance_quantiles(balances: DataFrame, catalog: DataFrame,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of account balances per game and resource type."""
    acc = balances.select("id_recurso", "id_pais", "codigo_partida", "cantidad").dropDuplicates(
        ["id_recurso", "id_pais", "codigo_partida"])
    kinds = catalog.select("id_recurso", "codigo_partida", "tipo_recurso").dropDuplicates(
        ["id_recurso", "codigo_partida"])
    a = acc.join(kinds, ["id_recurso", "codigo_partida"], "left")
    q = a.groupBy("codigo_partida", "tipo_recurso").agg(
        F.count("*").alias("cuentas"),
        F.percentile_approx("cantidad", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("codigo_partida", "tipo_recurso", "cuentas", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
