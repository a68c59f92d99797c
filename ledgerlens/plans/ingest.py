"""Loading raw tables: one copy per key, typed columns, and a quarantine for rows
that break keys or allowed values. Reruns over the same input write the same tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import array_len
from ledgerlens.operators.admission import admit_in_order
from ledgerlens.plans.chats import chat_summary
from ledgerlens.sources.documents import parse_documents, readable, text_at
from ledgerlens.sources.schemas import MESSAGE_SCHEMA

LEDGER_FLAGS = ("S", "N")
MESSAGE_KINDS = ("publico", "privado")


def ledger_checks(ledger: DataFrame, rounds: DataFrame, balances: DataFrame) -> DataFrame:
    """Each distinct entry with ``motivo`` = its first failed check, or null."""
    e = ledger.dropDuplicates(["id_consumo_registro"])
    known_round = rounds.select("id_ronda", "codigo_partida").distinct().withColumn("_r", F.lit(True))
    known_acc = balances.select("id_recurso", "id_pais", "codigo_partida").distinct().withColumn("_a", F.lit(True))
    e = e.join(known_round, ["id_ronda", "codigo_partida"], "left").join(
        known_acc, ["id_recurso", "id_pais", "codigo_partida"], "left")
    flag_ok = lambda c: F.col(c).isNull() | F.col(c).isin(*LEDGER_FLAGS)
    motivo = (F.when(F.col("_r").isNull(), F.lit("ronda_desconocida"))
              .when(F.col("id_recurso").isNotNull() & F.col("_a").isNull(), F.lit("cuenta_desconocida"))
              .when(~(flag_ok("produccion_suspendida") & flag_ok("produccion_disminuida")), F.lit("bandera_invalida")))
    return e.withColumn("motivo", motivo).select(*ledger.columns, "motivo")


def valid_message() -> Column:
    return F.col("timestamp").isNotNull() & F.coalesce(F.col("tipo_mensaje").isin(*MESSAGE_KINDS), F.lit(False))


def message_columns(messages: DataFrame, *more: Column) -> DataFrame:
    """The flat columns of the typed message table, with ``more`` after the type of content."""
    return messages.select(
        "_id", "chat_id", "timestamp", "tipo_mensaje", "remitente_alias", "destinatario_alias", "estado",
        F.col("contenido.tipo").alias("contenido_tipo"), *more,
        array_len("interacciones.likes_usuarios").alias("total_likes"),
        array_len("interacciones.denuncias").alias("total_denuncias"))


def ingest_chats_summary(chats: DataFrame) -> DataFrame:
    return chat_summary(chats)


def exported_messages(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages from JSON texts (``linea``, ``documento``): the last readable copy of each
    document in the form of the messages table, and the rows that are not readable."""
    ok = readable(F.col("documento"), '_id["$oid"]', "chat_id")
    latest = (export.where(ok).groupBy(text_at(F.col("documento"), '_id["$oid"]').alias("id"))
              .agg(F.max_by("documento", "linea").alias("documento")))
    return parse_documents(latest, "documento", MESSAGE_SCHEMA), export.where(~ok)


# Most characters of each text of a registration, and the texts that it must have.
USER_SIZES = {"alias": 50, "telefono": 50, "genero": 50, "nombre": 100, "correo_electronico": 100, "nacionalidad": 100}
USER_REQUIRED = ("alias", "nombre", "correo_electronico", "nacionalidad")


def admitted_users(rows: DataFrame, now: Column) -> tuple[DataFrame, DataFrame]:
    """Registrations in the order of ``linea``: those admitted, with their date as a time, and
    those refused, with ``motivo``.

    A date is written YYYY-MM-DD; without one, ``now`` counts. No two admitted rows share an
    alias or an address, and a refused one takes neither."""
    date = F.expr("try_cast(fecha_registro AS date)")
    no_date = F.coalesce(F.col("fecha_registro"), F.lit("")) == ""
    motivo = F.coalesce(
        *[F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit(f"falta_{c}")) for c in USER_REQUIRED],
        *[F.when(F.length(c) > size, F.lit(f"{c}_demasiado_largo")) for c, size in USER_SIZES.items()],
        F.when(~no_date & (date.isNull() | ~F.col("fecha_registro").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.lit("fecha_invalida")))
    checked = rows.withColumn("motivo", motivo)
    admitted, repeated = admit_in_order(checked.where("motivo is null").drop("motivo"), "linea", ["alias", "correo_electronico"])
    refused = checked.where("motivo is not null").unionByName(
        repeated.withColumn("motivo", F.concat(F.col("clave"), F.lit("_repetido"))).drop("clave"))
    time = F.when(no_date, now.cast("timestamp_ntz")).otherwise(date.cast("timestamp_ntz"))
    return admitted.withColumn("fecha_registro", time), refused
