"""Reports over chat documents (one document per game chat)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _participants(chats: DataFrame) -> DataFrame:
    return chats.select(F.col("_id").alias("chat_id"), F.inline("participantes"))


def chats_by_creation(chats: DataFrame) -> DataFrame:
    """All chats, oldest first."""
    return chats.select("_id", "fecha_creacion", "version_esquema").orderBy(
        F.col("fecha_creacion").asc_nulls_first(), "_id")


def chats_by_last_message(chats: DataFrame) -> DataFrame:
    """All chats by their stored last-message time, newest first."""
    return chats.select("_id", F.col("estadisticas.ultimo_mensaje").alias("ultimo_mensaje")).orderBy(
        F.col("ultimo_mensaje").desc_nulls_last(), "_id")


def active_participants(chats: DataFrame, alias: str | None = None) -> DataFrame:
    """Active participants of every chat; an alias listed twice appears once."""
    p = _participants(chats).filter(F.col("alias").isNotNull() & (F.col("activo") == F.lit(True)))
    if alias is not None:
        p = p.filter(F.col("alias") == alias)
    return p.groupBy("chat_id", "alias").agg(F.min("fecha_union").alias("fecha_union"))


def check_unique_participants(chats: DataFrame) -> DataFrame:
    """Aliases listed more than once among one chat's participants."""
    p = _participants(chats).filter(F.col("alias").isNotNull())
    counts = p.groupBy("chat_id", "alias").agg(F.count("*").cast("int").alias("n_listados"))
    return counts.filter(F.col("n_listados") >= 2)


def chat_summary(chats: DataFrame) -> DataFrame:
    """Chat identity with distinct and active participant counts and the stored total."""
    aliases = F.transform("participantes", lambda p: p["alias"])
    active = F.transform(F.filter("participantes", lambda p: p["activo"] == F.lit(True)),
                         lambda p: p["alias"])
    count = lambda arr: F.coalesce(F.size(F.array_compact(F.array_distinct(arr))), F.lit(0)).cast("int")
    return chats.select(
        "_id", "fecha_creacion", "version_esquema",
        count(aliases).alias("participantes_distintos"),
        count(active).alias("participantes_activos"),
        F.col("estadisticas.total_mensajes").alias("total_mensajes_guardado"))
