"""Reports over chat messages stored as nested documents.

Every function takes the message table as stored (redelivered copies included) and
collapses copies by ``_id`` itself, after any filter that can be pushed to the scan,
so the deduplicating shuffle only moves the rows and columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import array_len, distinct_nonnull_count, exact_in

HOT_CHAT = "PARTIDA_LIGA_ABIERTA"
CONTENT_TYPES = ("texto", "propuesta_comercio", "accion_juego", "estrategia_compartida")
MODERATED_STATES = ("moderado", "eliminado")

LIKES = "interacciones.likes_usuarios"
REPORTS = "interacciones.denuncias"


def unique_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per ``_id``; copies are exact, so distinct projected rows are exactly
    one per ``_id``.

    Projecting first keeps long texts and unused nested payload out of the shuffle,
    and ``distinct`` over the projection runs as a hash aggregation (keeping one row
    per ``_id`` by ``dropDuplicates`` would carry text values in the aggregation
    buffer and fall back to a sort-based aggregation).
    """
    cols = list(dict.fromkeys(["_id", *columns]))
    return messages.select(*cols).distinct()


def _leader(counts: DataFrame, group: list[str], who: list[str], n: str) -> DataFrame:
    """Per group, the row with the highest ``n``; ties go to the smallest ``who``.

    A plain aggregate (min of a struct) rather than a sorted window, so it runs as a
    partial + final aggregation with no per-group sort.
    """
    best = F.min(F.struct((-F.col(n)).alias("neg"), *[F.col(w) for w in who])).alias("best")
    out = counts.groupBy(*group).agg(best)
    return out.select(*group, *[F.col(f"best.{w}").alias(w) for w in who],
                      (-F.col("best.neg")).alias(n))


def sender_counts(messages: DataFrame, chat_id: str | None = None) -> DataFrame:
    """Messages per chat and sender, with public and private counts."""
    m = messages if chat_id is None else messages.filter(F.col("chat_id") == chat_id)
    m = m.filter(F.col("remitente_alias").isNotNull())
    m = unique_messages(m, "chat_id", "remitente_alias", "tipo_mensaje")
    return m.groupBy("chat_id", "remitente_alias").agg(
        F.count("*").alias("n_mensajes"),
        F.count(F.when(F.col("tipo_mensaje") == "publico", 1)).alias("n_publicos"),
        F.count(F.when(F.col("tipo_mensaje") == "privado", 1)).alias("n_privados"))


def _sent_counts(messages: DataFrame) -> DataFrame:
    m = messages.filter(F.col("remitente_alias").isNotNull())
    m = unique_messages(m, "chat_id", "remitente_alias")
    return m.groupBy("chat_id", F.col("remitente_alias").alias("alias")).agg(
        F.count("*").alias("mensajes_enviados"))


def top_sender_per_chat(messages: DataFrame) -> DataFrame:
    """Per chat, the alias with the most messages (any type or state); ties to the
    smallest alias."""
    return _leader(_sent_counts(messages), ["chat_id"], ["alias"], "mensajes_enviados")


def public_feed(messages: DataFrame, chat_id: str = HOT_CHAT) -> DataFrame:
    """A chat's public messages oldest first, moderated ones included."""
    m = messages.filter((F.col("chat_id") == chat_id) & (F.col("tipo_mensaje") == "publico"))
    m = unique_messages(m, "timestamp", "remitente_alias", "contenido.texto", LIKES, REPORTS)
    return m.select(
        F.col("timestamp").alias("fecha"), F.col("remitente_alias").alias("remitente"),
        F.col("texto").alias("mensaje"), array_len("likes_usuarios").alias("total_likes"),
        array_len("denuncias").alias("total_denuncias"), "_id",
    ).orderBy(F.col("fecha").asc_nulls_first(), "_id")


def private_thread(messages: DataFrame, chat_id: str = HOT_CHAT,
                   alias: str | None = None) -> DataFrame:
    """Private messages a user sent or received in one chat, oldest first.

    Without an alias, the chat's most active sender is used; it is found with a
    one-row aggregate joined back, never collected to the Spark driver.
    """
    in_chat = messages.filter(F.col("chat_id") == chat_id)
    if alias is None:
        who = top_sender_per_chat(in_chat).select("chat_id", F.col("alias").alias("_who"))
    else:
        who = in_chat.sparkSession.createDataFrame([(chat_id, alias)], "chat_id string, _who string")
    priv = in_chat.filter(F.col("tipo_mensaje") == "privado")
    priv = unique_messages(priv, "chat_id", "timestamp", "remitente_alias",
                           "destinatario_alias", "contenido.texto", LIKES)
    m = priv.join(F.broadcast(who), "chat_id").filter(
        (F.col("remitente_alias") == F.col("_who")) | (F.col("destinatario_alias") == F.col("_who")))
    return m.select(
        F.col("timestamp").alias("fecha"), F.col("remitente_alias").alias("remitente"),
        F.col("destinatario_alias").alias("destinatario"), F.col("texto").alias("mensaje"),
        array_len("likes_usuarios").alias("total_likes"), "_id",
    ).orderBy(F.col("fecha").asc_nulls_first(), "_id")


def chat_timeline(messages: DataFrame, chat_id: str = HOT_CHAT) -> DataFrame:
    """All messages of one chat in time order, any type or state."""
    m = messages.filter(F.col("chat_id") == chat_id)
    m = unique_messages(m, "timestamp", "remitente_alias", "destinatario_alias",
                        "tipo_mensaje", "estado", "contenido.tipo")
    return m.select("_id", "timestamp", "remitente_alias", "destinatario_alias",
                    "tipo_mensaje", "estado", F.col("tipo").alias("contenido_tipo")
                    ).orderBy(F.col("timestamp").asc_nulls_first(), "_id")


def busiest_private_pair(messages: DataFrame, chat_id: str = HOT_CHAT) -> DataFrame:
    """The (sender, recipient) pair with the most private messages in a chat; ties to
    the smallest sender, then recipient. One row, or none."""
    m = messages.filter((F.col("chat_id") == chat_id) & (F.col("tipo_mensaje") == "privado")
                        & F.col("remitente_alias").isNotNull()
                        & F.col("destinatario_alias").isNotNull())
    m = unique_messages(m, "chat_id", "remitente_alias", "destinatario_alias")
    counts = m.groupBy("chat_id", "remitente_alias", "destinatario_alias").agg(
        F.count("*").alias("n"))
    return _leader(counts, ["chat_id"], ["remitente_alias", "destinatario_alias"], "n")


def private_pair(messages: DataFrame, chat_id: str = HOT_CHAT, sender: str | None = None,
                 recipient: str | None = None) -> DataFrame:
    """Private messages from one user to another within one chat, oldest first.

    Without a pair, the chat's busiest private pair is used."""
    if sender is None or recipient is None:
        pair = busiest_private_pair(messages, chat_id).select(
            "chat_id", F.col("remitente_alias").alias("_s"), F.col("destinatario_alias").alias("_r"))
    else:
        pair = messages.sparkSession.createDataFrame(
            [(chat_id, sender, recipient)], "chat_id string, _s string, _r string")
    m = messages.filter((F.col("chat_id") == chat_id) & (F.col("tipo_mensaje") == "privado"))
    m = unique_messages(m, "chat_id", "timestamp", "remitente_alias", "destinatario_alias",
                        "contenido.texto")
    m = m.join(F.broadcast(pair), "chat_id").filter(
        (F.col("remitente_alias") == F.col("_s")) & (F.col("destinatario_alias") == F.col("_r")))
    return m.select("_id", "timestamp", F.col("texto").alias("mensaje")).orderBy(
        F.col("timestamp").asc_nulls_first(), "_id")


def _top_alias(messages: DataFrame, alias_col: str, condition: Column | None = None) -> DataFrame:
    """One row ``_who``: the alias in ``alias_col`` with the most distinct messages."""
    m = messages.filter(F.col(alias_col).isNotNull())
    if condition is not None:
        m = m.filter(condition)
    m = unique_messages(m, alias_col).withColumn("_k", F.lit(1))
    counts = m.groupBy("_k", F.col(alias_col).alias("_who")).agg(F.count("*").alias("n"))
    return _leader(counts, ["_k"], ["_who"], "n")


def _for_alias(messages: DataFrame, alias_col: str, alias: str | None,
               condition: Column | None = None) -> DataFrame:
    if alias is not None:
        return messages.filter(F.col(alias_col) == alias)
    who = _top_alias(messages, alias_col, condition).select("_who")
    return messages.join(F.broadcast(who), F.col(alias_col) == F.col("_who"), "left_semi")


def sent_by_user(messages: DataFrame, alias: str | None = None) -> DataFrame:
    """All messages a user sent, across chats, newest first (default: busiest sender)."""
    m = _for_alias(messages, "remitente_alias", alias)
    m = unique_messages(m, "chat_id", "timestamp", "tipo_mensaje", "destinatario_alias", "estado")
    return m.select("_id", "chat_id", "timestamp", "tipo_mensaje", "destinatario_alias",
                    "estado").orderBy(F.col("timestamp").desc_nulls_last(), "_id")


def received_by_user(messages: DataFrame, alias: str | None = None) -> DataFrame:
    """All messages addressed to a user, across chats, newest first (default: the
    alias that received the most)."""
    m = _for_alias(messages, "destinatario_alias", alias)
    m = unique_messages(m, "chat_id", "timestamp", "remitente_alias", "tipo_mensaje", "estado")
    return m.select("_id", "chat_id", "timestamp", "remitente_alias", "tipo_mensaje",
                    "estado").orderBy(F.col("timestamp").desc_nulls_last(), "_id")


def private_inbox(messages: DataFrame, alias: str | None = None,
                  start: str = "2026-01-01 00:00:00", end: str = "2026-07-01 00:00:00") -> DataFrame:
    """Private messages received by a user in ``[start, end)`` (UTC), oldest first.

    Default alias: the one that received the most private messages."""
    private = F.col("tipo_mensaje") == "privado"
    m = _for_alias(messages, "destinatario_alias", alias, private)
    m = m.filter(private & (F.col("timestamp") >= F.to_timestamp(F.lit(start)))
                 & (F.col("timestamp") < F.to_timestamp(F.lit(end))))
    m = unique_messages(m, "chat_id", "timestamp", "remitente_alias", "contenido.texto")
    return m.select("_id", "chat_id", "timestamp", "remitente_alias",
                    F.col("texto").alias("mensaje")).orderBy("timestamp", "_id")


def messages_by_state(messages: DataFrame, states=MODERATED_STATES) -> DataFrame:
    """Messages in the given moderation states with their moderation record."""
    m = messages.filter(exact_in("estado", states))
    m = unique_messages(m, "chat_id", "estado", "remitente_alias", "moderacion")
    return m.select("_id", "chat_id", "estado", "remitente_alias",
                    F.col("moderacion.moderador_alias").alias("moderador_alias"),
                    F.col("moderacion.razon").alias("razon"),
                    F.col("moderacion.accion_tomada").alias("accion_tomada"),
                    F.col("moderacion.sancion_aplicada.tipo").alias("sancion_tipo"),
                    F.col("moderacion.sancion_aplicada.duracion_silencio").alias("duracion_silencio"))


def messages_by_content_type(messages: DataFrame, types=CONTENT_TYPES) -> DataFrame:
    """Messages of the given content types with a summary of their typed payload."""
    m = messages.filter(exact_in("contenido.tipo", types))
    m = unique_messages(m, "chat_id", "contenido.tipo", "contenido.propuesta_comercio",
                        "contenido.accion_juego", "contenido.estrategia_compartida")
    return m.select(
        "_id", "chat_id", F.col("tipo").alias("contenido_tipo"),
        array_len("propuesta_comercio.recursos_ofrecidos").alias("n_ofrecidos"),
        array_len("propuesta_comercio.recursos_solicitados").alias("n_solicitados"),
        F.col("accion_juego.costo_total").alias("costo_total"),
        array_len("estrategia_compartida.objetivos_finales").alias("n_objetivos"))


def chat_activity_daily(messages: DataFrame) -> DataFrame:
    """Per chat and UTC day: messages, public/private counts, senders, likes, reports."""
    m = messages.filter(F.col("timestamp").isNotNull())
    m = unique_messages(m, "chat_id", "timestamp", "tipo_mensaje", "remitente_alias", LIKES, REPORTS)
    m = m.select("chat_id", F.to_date("timestamp").alias("dia"), "tipo_mensaje",
                 "remitente_alias", array_len("likes_usuarios").alias("nl"),
                 array_len("denuncias").alias("nd"))
    per_day = m.groupBy("chat_id", "dia").agg(
        F.count("*").alias("mensajes"),
        F.count(F.when(F.col("tipo_mensaje") == "publico", 1)).alias("publicos"),
        F.count(F.when(F.col("tipo_mensaje") == "privado", 1)).alias("privados"),
        F.sum("nl").cast("long").alias("likes"), F.sum("nd").cast("long").alias("denuncias"))
    senders = (m.filter(F.col("remitente_alias").isNotNull())
               .groupBy("chat_id", "dia", "remitente_alias").agg(F.lit(1).alias("_one"))
               .groupBy("chat_id", "dia").agg(F.count("*").alias("remitentes")))
    out = per_day.join(senders, ["chat_id", "dia"], "left")
    return out.select("chat_id", "dia", "mensajes", "publicos", "privados",
                      F.coalesce("remitentes", F.lit(0)).cast("long").alias("remitentes"),
                      "likes", "denuncias")


def abuse_report_summary(messages: DataFrame) -> DataFrame:
    """Per chat and reported sender: reports, distinct reporters, reported and
    moderated messages, and the most frequent reason."""
    m = messages.filter(F.col("remitente_alias").isNotNull())
    m = unique_messages(m, "chat_id", "remitente_alias", "estado", REPORTS)
    keys = ["chat_id", "remitente_alias"]
    per_sender = m.groupBy(*keys).agg(
        F.sum(array_len("denuncias")).cast("long").alias("denuncias"),
        F.count(F.when(array_len("denuncias") > 0, 1)).alias("mensajes_denunciados"),
        F.count(F.when(F.col("estado") == "moderado", 1)).alias("moderados"))
    reports = m.select(*keys, F.explode("denuncias").alias("d")).select(
        *keys, F.col("d.por_alias").alias("por_alias"), F.col("d.motivo").alias("motivo"))
    reporters = (reports.filter(F.col("por_alias").isNotNull())
                 .groupBy(*keys, "por_alias").agg(F.lit(1).alias("_one"))
                 .groupBy(*keys).agg(F.count("*").alias("denunciantes")))
    reasons = (reports.filter(F.col("motivo").isNotNull())
               .groupBy(*keys, "motivo").agg(F.count("*").alias("n")))
    top_reason = _leader(reasons, keys, ["motivo"], "n").select(
        *keys, F.col("motivo").alias("motivo_principal"))
    out = (per_sender.filter(F.col("denuncias") > 0)
           .join(reporters, keys, "left").join(top_reason, keys, "left"))
    return out.select(*keys, "denuncias",
                      F.coalesce("denunciantes", F.lit(0)).cast("long").alias("denunciantes"),
                      "mensajes_denunciados", "moderados", "motivo_principal")


def moderation_queue(messages: DataFrame, k: int = 2) -> DataFrame:
    """Active messages reported by at least ``k`` distinct users, most reported first."""
    m = messages.filter(F.col("estado") == "activo")
    m = unique_messages(m, "chat_id", "remitente_alias", REPORTS)
    reporters = F.transform("denuncias", lambda d: d["por_alias"])
    m = m.select("_id", "chat_id", "remitente_alias",
                 distinct_nonnull_count(reporters).alias("denunciantes"),
                 F.array_min(F.transform("denuncias", lambda d: d["timestamp"])).alias("primera_denuncia"))
    return m.filter(F.col("denunciantes") >= k).orderBy(
        F.col("denunciantes").desc(), F.col("primera_denuncia").asc_nulls_last(), "_id")


def trade_proposal_items(messages: DataFrame) -> DataFrame:
    """One row per offered or requested item of every trade proposal posted in chat."""
    m = messages.filter(F.col("contenido.propuesta_comercio").isNotNull())
    m = unique_messages(m, "chat_id", "contenido.propuesta_comercio")

    def side(field: str, label: str) -> DataFrame:
        return m.select("_id", "chat_id", F.lit(label).alias("lado"),
                        F.posexplode(f"propuesta_comercio.{field}").alias("p", "it"))

    items = side("recursos_ofrecidos", "ofrecido").unionByName(
        side("recursos_solicitados", "solicitado"))
    return items.select("_id", "chat_id", "lado", (F.col("p") + 1).cast("int").alias("posicion"),
                        F.col("it.id_recurso").alias("id_recurso"), F.col("it.nombre").alias("nombre"),
                        F.col("it.cantidad").alias("cantidad"),
                        F.col("it.valor_estimado").alias("valor_estimado"),
                        F.col("it.transporte").alias("transporte"))


def top_liked_messages(messages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most liked messages of every chat (likes = distinct likers).

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle, so a very busy chat sends only its local top ``k`` per partition.
    """
    m = unique_messages(messages, "chat_id", "remitente_alias", "timestamp", LIKES)
    m = m.select("_id", "chat_id", "remitente_alias", "timestamp",
                 distinct_nonnull_count("likes_usuarios").alias("likes"))
    w = Window.partitionBy("chat_id").orderBy(
        F.col("likes").desc(), F.col("timestamp").asc_nulls_last(), "_id")
    ranked = m.withColumn("posicion", F.row_number().over(w)).filter(F.col("posicion") <= k)
    return ranked.select("chat_id", F.col("posicion").cast("int"), "_id", "remitente_alias", "likes")


def like_pairs(messages: DataFrame) -> DataFrame:
    """Per chat, liker (fan) and author: how many of the author's messages the fan liked."""
    m = messages.filter(F.col("remitente_alias").isNotNull())
    m = unique_messages(m, "chat_id", "remitente_alias", LIKES)
    fans = m.select("chat_id", F.col("remitente_alias").alias("autor"),
                    F.explode(F.array_compact(F.array_distinct("likes_usuarios"))).alias("fan"))
    return fans.groupBy("chat_id", "fan", "autor").agg(F.count("*").alias("mensajes"))


def emoji_usage(messages: DataFrame) -> DataFrame:
    """How often each emoji is used in each chat, and in how many messages."""
    m = unique_messages(messages, "chat_id", "contenido.emojis")
    uses = m.select("_id", "chat_id", F.explode("emojis").alias("emoji")).filter(
        F.col("emoji").isNotNull())
    per_msg = uses.groupBy("chat_id", "emoji", "_id").agg(F.count("*").alias("n"))
    return per_msg.groupBy("chat_id", "emoji").agg(
        F.sum("n").cast("long").alias("usos"), F.count("*").alias("mensajes"))


def message_rollup(messages: DataFrame) -> DataFrame:
    """Per chat: distinct messages, public, private, likes, reports and latest time."""
    m = unique_messages(messages, "chat_id", "tipo_mensaje", "timestamp", LIKES, REPORTS)
    return m.groupBy("chat_id").agg(
        F.count("*").alias("mensajes"),
        F.count(F.when(F.col("tipo_mensaje") == "publico", 1)).alias("publicos"),
        F.count(F.when(F.col("tipo_mensaje") == "privado", 1)).alias("privados"),
        F.sum(array_len("likes_usuarios")).cast("long").alias("likes"),
        F.sum(array_len("denuncias")).cast("long").alias("denuncias"),
        F.max("timestamp").alias("ultimo"))


def reconcile_chat_counters(chats: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored chat counters next to the counts computed from the messages."""
    real = message_rollup(messages.join(chats.select(F.col("_id").alias("chat_id")),
                                        "chat_id", "left_semi"))
    c = chats.select(F.col("_id").alias("chat_id"), "estadisticas")
    out = c.join(real, "chat_id", "left")
    z = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    st = lambda name: F.col(f"estadisticas.{name}")
    return out.select(
        "chat_id",
        st("total_mensajes").alias("guardado_total"), z("mensajes").alias("real_total"),
        st("total_mensajes_publicos").alias("guardado_publicos"), z("publicos").alias("real_publicos"),
        st("total_mensajes_privados").alias("guardado_privados"), z("privados").alias("real_privados"),
        st("total_likes").alias("guardado_likes"), z("likes").alias("real_likes"),
        st("total_denuncias").alias("guardado_denuncias"), z("denuncias").alias("real_denuncias"),
        F.col("ultimo").alias("ultimo_real"))


def proposal_market(messages: DataFrame) -> DataFrame:
    """Per chat and resource: how much is offered and requested in trade proposals.

    Built on the flattened proposal items; items without a resource id are left out."""
    items = trade_proposal_items(messages).filter(F.col("id_recurso").isNotNull())
    offered = F.col("lado") == "ofrecido"
    requested = F.col("lado") == "solicitado"
    total = lambda cond, col: F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("long")
    return items.groupBy("chat_id", "id_recurso").agg(
        F.count_distinct("_id").alias("propuestas"),
        total(offered, "cantidad").alias("unidades_ofrecidas"),
        total(requested, "cantidad").alias("unidades_solicitadas"),
        total(offered, "valor_estimado").alias("valor_ofrecido"),
        total(requested, "valor_estimado").alias("valor_solicitado"))
