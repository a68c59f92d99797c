"""Structured Streaming versions of the message and ledger jobs.

Every job reads its source as a stream with a declared schema, keeps its state in
the checkpoint folder (so a stopped job resumes from the last committed batch), and
writes through ``foreachBatch`` into a folder per batch id. A batch that is re-run
after a failure overwrites its own folder with the same rows, so output is written
exactly once. Aggregating jobs write the rows that changed in each batch; the
current table is the latest row per key (``latest_rows``).

Redelivered documents are dropped with a streaming ``dropDuplicates`` on the key;
its state holds every key seen (copies may arrive arbitrarily late), spread over
the shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import array_len
from ledgerlens.sources.schemas import MESSAGE_SCHEMA, RESOURCE_LEDGER
from ledgerlens.streaming.batches import batch_folder, latest_rows, previous_batches
from ledgerlens.plans.ingest import message_columns, valid_message

MESSAGE_OUTPUT = ["_id", "chat_id", "timestamp", "tipo_mensaje", "remitente_alias", "destinatario_alias",
                  "estado", "contenido_tipo", "total_likes", "total_denuncias"]


def table_path(folder: str, name: str) -> str:
    """The stream path of a stored table. As a pattern it fits a single file as well as a
    folder of part files; a plain path would only do for the folder."""
    return f"{folder}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema. ``path`` is a folder (or a
    single file); ``pattern`` restricts the file names picked up. Times are UTC
    instants bucketed by UTC hour, so the session works in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(path)


def _run(stream: DataFrame, out: str, handler, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_ingest_messages(messages: DataFrame, out: str) -> None:
    """Append each new message once to ``out/messages``; unusable ones go to
    ``out/quarantine`` with their reason."""
    unique = messages.dropDuplicates(["_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = valid_message()
        batch.filter(ok).write.mode("overwrite").parquet(batch_folder(f"{out}/messages", batch_id))
        batch.filter(~ok).withColumn("motivo", F.when(F.col("timestamp").isNull(), "sin_fecha").otherwise(
            "tipo_invalido")).write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id))
        batch.unpersist()

    _run(unique, out, handle)


def ingested_messages(spark: SparkSession, out: str) -> DataFrame:
    return message_columns(spark.read.parquet(f"{out}/messages"))


def _snapshot_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))
    return handle


def stream_chat_counters(messages: DataFrame, out: str) -> None:
    """Per chat: messages, public, private, likes, reports and latest time."""
    m = messages.dropDuplicates(["_id"])
    counts = m.groupBy("chat_id").agg(
        F.count("*").alias("mensajes"),
        F.count(F.when(F.col("tipo_mensaje") == "publico", 1)).alias("publicos"),
        F.count(F.when(F.col("tipo_mensaje") == "privado", 1)).alias("privados"),
        F.sum(array_len("interacciones.likes_usuarios")).cast("long").alias("likes"),
        F.sum(array_len("interacciones.denuncias")).cast("long").alias("denuncias"),
        F.max("timestamp").alias("ultimo"))
    _run(counts, out, _snapshot_handler(out), "update")


def stream_hourly_activity(messages: DataFrame, out: str) -> None:
    """Messages and distinct senders per chat and hour of the message's own time."""
    m = messages.dropDuplicates(["_id"]).filter(F.col("timestamp").isNotNull())
    hourly = m.groupBy("chat_id", F.date_trunc("hour", "timestamp").alias("hora")).agg(
        F.count("*").alias("mensajes"), F.collect_set("remitente_alias").alias("_senders"))
    hourly = hourly.select("chat_id", "hora", "mensajes", F.size("_senders").cast("long").alias("remitentes"))
    _run(hourly, out, _snapshot_handler(out), "update")


def stream_top_senders(messages: DataFrame, out: str) -> None:
    """Each chat's most active sender (ties to the smallest alias).

    Per-(chat, sender) counts only grow, so a chat's new leader is the best of its
    previous leader and the senders whose counts changed in this batch; the leader
    table stays one row per chat."""
    m = messages.dropDuplicates(["_id"]).filter(F.col("remitente_alias").isNotNull())
    counts = m.groupBy("chat_id", F.col("remitente_alias").alias("alias")).agg(
        F.count("*").alias("mensajes_enviados"))
    leaders = f"{out}/leaders"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = batch
        earlier = previous_batches(spark, leaders, batch_id)
        if earlier is not None:
            chats = batch.select("chat_id").distinct()
            candidates = candidates.unionByName(
                latest_rows(earlier, ["chat_id"]).join(chats, "chat_id", "left_semi"))
        best = candidates.groupBy("chat_id").agg(F.min(F.struct(
            (-F.col("mensajes_enviados")).alias("neg"), "alias")).alias("b"))
        best.select("chat_id", "b.alias", (-F.col("b.neg")).alias("mensajes_enviados")).write.mode(
            "overwrite").parquet(batch_folder(leaders, batch_id))

    _run(counts, out, handle, "update")


def stream_ledger_debt_totals(ledger: DataFrame, out: str) -> None:
    """Per country: logged debt, consumption, production and entries."""
    e = ledger.dropDuplicates(["id_consumo_registro"])
    totals = e.groupBy("codigo_partida", "id_pais").agg(
        F.sum("deuda_generada").cast("long").alias("deuda"),
        F.sum("unidades_consumidas").cast("long").alias("consumidas"),
        F.sum("unidades_producidas").cast("long").alias("producidas"),
        F.count("*").alias("entradas"))
    _run(totals, out, _snapshot_handler(out), "update")


def current_table(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The current rows of a per-batch snapshot folder: latest batch per key."""
    return latest_rows(spark.read.parquet(folder), keys)


def message_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                   pattern: str | None = None) -> DataFrame:
    return read_stream(spark, source, MESSAGE_SCHEMA, files_per_batch, pattern)


def ledger_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                  pattern: str | None = None) -> DataFrame:
    return read_stream(spark, source, RESOURCE_LEDGER, files_per_batch, pattern)
