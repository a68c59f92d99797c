"""Messages that break the rules of their chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import array_len
from ledgerlens.operators.scans import prefix_max_before
from ledgerlens.plans.messages import unique_messages

DAY = 86_400_000_000  # microseconds
SPEAKER = ["chat_id", "remitente_alias"]


def silenced_messages(messages: DataFrame) -> DataFrame:
    """Ids of messages sent while their sender was silenced in that chat.

    Silences and messages of a sender are put in one order of time. A message was sent under
    silence if the latest end of all silences that began by then is still to come. That needs
    no join of messages with silences, and the days of a busy sender are handled separately."""
    minutes = F.col("moderacion.sancion_aplicada.duracion_silencio")
    start = F.unix_micros("moderacion.fecha_moderacion")
    # A silence that begins with a message comes first, hence even and odd places.
    silences = messages.where(minutes.isNotNull() & F.col("moderacion.fecha_moderacion").isNotNull()).select(
        *SPEAKER, (2 * start).alias("place"), (start + minutes * 60_000_000).alias("end")).distinct()
    silences = silences.groupBy(*SPEAKER, "place").agg(F.max("end").alias("end"))
    sent = unique_messages(messages, *SPEAKER, "timestamp").join(silences.select(*SPEAKER).distinct(), SPEAKER, "left_semi").select(
        *SPEAKER, (2 * F.unix_micros("timestamp") + 1).alias("place"), F.lit(None).cast("long").alias("end"), "_id")
    events = sent.unionByName(silences.join(sent.select(*SPEAKER).distinct(), SPEAKER, "left_semi"), allowMissingColumns=True)
    known = prefix_max_before(events.where("place is not null"), SPEAKER, "place", "end", "silent_until", 2 * DAY)
    return known.where(F.col("_id").isNotNull() & (2 * F.col("silent_until") + 1 > F.col("place"))).select("_id")


def chat_rule_violations(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """One row per message and broken rule: private messages, long texts or emojis where the
    chat's settings forbid them, and messages of silenced senders. Missing settings forbid
    nothing."""
    settings = chats.select(F.col("_id").alias("chat_id"), "configuracion.*")
    facts = messages.select(
        "_id", *SPEAKER, "timestamp", (F.col("tipo_mensaje") == "privado").alias("private"),
        F.length("contenido.texto").alias("size"), (array_len("contenido.emojis") > 0).alias("emojis")).distinct()
    rules = {"privado_no_permitido": F.col("private") & ~F.col("permitir_mensajes_privados"),
             "demasiado_largo": F.col("size") > F.col("max_caracteres_mensaje"),
             "emojis_no_permitidos": F.col("emojis") & ~F.col("emojis_permitidos")}
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    columns = ["_id", "regla", *SPEAKER, "timestamp"]
    by_settings = facts.join(settings, "chat_id").withColumn("regla", F.explode(broken)).select(*columns)
    silenced = facts.join(silenced_messages(messages), "_id", "left_semi").withColumn("regla", F.lit("silenciado"))
    return by_settings.unionByName(silenced.select(*columns))
