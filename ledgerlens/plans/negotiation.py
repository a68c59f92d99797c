"""From trade proposals in chat to the barters that took them up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.messages import unique_messages


def with_turn(rows: DataFrame, rounds: DataFrame, time: str) -> DataFrame:
    """``rows`` of games with ``turn``: how many rounds of the game had begun by ``time``."""
    begun = rounds.where("fecha_inicio is not null").select("codigo_partida", "id_ronda", "fecha_inicio").distinct()
    begun = begun.groupBy("codigo_partida").agg(F.collect_list(F.col("fecha_inicio").cast("timestamp")).alias("begun"))
    turn = F.expr(f"size(filter(coalesce(begun, array()), x -> x <= {time}))")
    return rows.join(begun, "codigo_partida", "left").withColumn("turn", turn).drop("begun")


def offers(messages: DataFrame, memberships: DataFrame, rounds: DataFrame) -> DataFrame:
    """Proposals whose sender has a country, one row per resource offered."""
    proposal = "contenido.propuesta_comercio"
    posted = unique_messages(messages.where(f"{proposal} is not null").select(
        "_id", F.col("chat_id").alias("codigo_partida"), "remitente_alias", "destinatario_alias", "timestamp",
        F.col(f"{proposal}.validez_turnos").alias("valid"), F.col(f"{proposal}.recursos_ofrecidos.id_recurso").alias("offered"),
        F.col(f"{proposal}.recursos_solicitados.id_recurso").alias("wanted")),
        "codigo_partida", "remitente_alias", "destinatario_alias", "timestamp", "valid", "offered", "wanted")
    seats = memberships.select("codigo_partida", "alias", "id_pais").distinct()
    sender = seats.select("codigo_partida", F.col("alias").alias("remitente_alias"), F.col("id_pais").alias("giver"))
    receiver = seats.select("codigo_partida", F.col("alias").alias("destinatario_alias"), F.col("id_pais").alias("partner"))
    seated = (posted.join(sender, ["codigo_partida", "remitente_alias"])
              .join(receiver, ["codigo_partida", "destinatario_alias"], "left")
              .where("destinatario_alias is null or partner is not null"))
    return with_turn(seated, rounds, "timestamp").withColumn("given", F.explode(F.array_distinct("offered"))).drop("offered")


def barter_sides(requests: DataFrame, rounds: DataFrame) -> DataFrame:
    """Each barter request as both of its parties see it: who gives what and gets what."""
    barters = with_turn(
        requests.where("tipo_solicitud = 'trueque'").select(
            "seq", "codigo_partida", F.col("fecha_solicitud").cast("timestamp").alias("asked"), "id_pais_origen",
            "id_pais_destino", "recurso_origen", "recurso_destino").distinct(), rounds, "asked")
    def side(mine: str, other: str):
        return F.struct(F.col(f"id_pais_{mine}").alias("giver"), F.col(f"id_pais_{other}").alias("other"),
                        F.col(f"recurso_{mine}").alias("given"), F.col(f"recurso_{other}").alias("gotten"))
    sides = F.explode(F.array(side("origen", "destino"), side("destino", "origen"))).alias("side")
    return barters.select("seq", "codigo_partida", "asked", F.col("turn").alias("asked_turn"), sides).select("*", "side.*").drop("side")


def proposal_outcomes(messages: DataFrame, memberships: DataFrame, requests: DataFrame, rounds: DataFrame) -> DataFrame:
    """Every trade proposal with the first barter request that took it up while it was valid, and
    the rounds that began in between; both null if there was none.

    Proposals meet requests by game, giving country and resource. The first request of each
    is aggregated where the two meet, so matches are never shuffled one by one."""
    turns = F.col("asked_turn") - F.col("turn")
    fits = ((F.col("asked") >= F.col("timestamp")) & (F.col("valid").isNull() | (turns < F.col("valid")))
            & (F.col("partner").isNull() | (F.col("partner") == F.col("other")))
            & ((F.coalesce(F.size("wanted"), F.lit(0)) <= 0) | F.array_contains("wanted", F.col("gotten"))))
    taken = (offers(messages, memberships, rounds).join(barter_sides(requests, rounds), ["codigo_partida", "giver", "given"])
             .where(fits).groupBy("_id").agg(F.min(F.struct("seq", turns.cast("long").alias("turnos"))).alias("first")))
    posted = unique_messages(messages.where("contenido.propuesta_comercio is not null"), "chat_id", "remitente_alias")
    return posted.join(taken, "_id", "left").select("_id", "chat_id", "remitente_alias", "first.seq", "first.turnos")
