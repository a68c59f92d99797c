"""Summary reports across games, countries and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import array_len, is_checkpoint
from ledgerlens.plans.messages import unique_messages

COUNTRY = ["codigo_partida", "id_pais"]


def medals_per_player(memberships: DataFrame, countries: DataFrame, achievements: DataFrame) -> DataFrame:
    """Achievements held through the countries each player is seated for, zero included."""
    seats = memberships.select("alias", "codigo_partida", "id_pais").dropDuplicates(["alias", "codigo_partida"])
    seats = seats.join(countries.select(*COUNTRY).distinct(), COUNTRY, "left_semi")
    held = achievements.select("id_logro", *COUNTRY).distinct().groupBy(*COUNTRY).agg(
        F.count("*").alias("n"))
    per_player = seats.join(held, COUNTRY).groupBy("alias").agg(F.sum("n").alias("n"))
    players = memberships.select("alias").distinct()
    return players.join(per_player, "alias", "left").select(
        "alias", F.coalesce("n", F.lit(0)).cast("long").alias("cantidad_medallas_obtenidas"))


def players_per_country(countries: DataFrame, memberships: DataFrame) -> DataFrame:
    """Distinct players seated for every country, with the sole player when one."""
    seats = memberships.select(*COUNTRY, "alias").distinct().groupBy(*COUNTRY).agg(
        F.count("*").alias("jugadores"), F.min("alias").alias("_a"))
    out = countries.select(*COUNTRY).distinct().join(seats, COUNTRY, "left")
    n = F.coalesce("jugadores", F.lit(0)).cast("long")
    return out.select(*COUNTRY, n.alias("jugadores"), F.when(n == 1, F.col("_a")).alias("unico"))


def country_standings(countries: DataFrame, balances: DataFrame) -> DataFrame:
    """Countries of every game ranked by total stock held (unique places)."""
    stock = balances.select("id_recurso", *COUNTRY, "cantidad").dropDuplicates(
        ["id_recurso", *COUNTRY]).groupBy(*COUNTRY).agg(
        F.sum("cantidad").alias("stock_total"), F.count("*").alias("cuentas"))
    c = countries.select(*COUNTRY, "estado").dropDuplicates(COUNTRY).join(stock, COUNTRY, "left")
    c = c.select(*COUNTRY, "estado", F.coalesce("cuentas", F.lit(0)).cast("long").alias("cuentas"),
                 F.coalesce("stock_total", F.lit(0)).cast("long").alias("stock_total"))
    w = Window.partitionBy("codigo_partida").orderBy(F.col("stock_total").desc(), "id_pais")
    return c.withColumn("posicion", F.row_number().over(w).cast("int"))


def building_inventory(building_lines: DataFrame) -> DataFrame:
    """Per country and building category: buildings, initial cost, upkeep and yield."""
    b = building_lines.distinct()
    amount = lambda kind: F.coalesce(F.sum(F.when(F.col("tipo_linea") == kind, F.col("cantidad"))),
                                     F.lit(0)).cast("long")
    per_building = b.groupBy("codigo_partida", "id_pais", "categoria", "id_construccion").agg(
        amount("costo_inicial").alias("ci"), amount("costo_periodico").alias("cp"),
        amount("produccion").alias("pr"))
    return per_building.groupBy("codigo_partida", "id_pais", "categoria").agg(
        F.count("*").alias("edificios"), F.sum("ci").cast("long").alias("costo_inicial"),
        F.sum("cp").cast("long").alias("mantenimiento"), F.sum("pr").cast("long").alias("produccion"))


def game_overview(countries: DataFrame, rounds: DataFrame, memberships: DataFrame,
                  messages: DataFrame) -> DataFrame:
    """One row per game: countries by state, rounds, checkpoints, players, messages."""
    games = countries.select("codigo_partida").union(rounds.select("codigo_partida")).distinct()
    c = countries.select("codigo_partida", "id_pais", "estado").distinct().groupBy("codigo_partida", "id_pais").agg(
        F.max((F.col("estado") == "ACTIVO").cast("int")).alias("a"),
        F.max((F.col("estado") == "ELIMINADO").cast("int")).alias("e")).groupBy("codigo_partida").agg(
        F.count("*").alias("paises"), F.sum("a").alias("activos"), F.sum("e").alias("eliminados"))
    r = rounds.filter(F.col("numero").isNotNull()).select("codigo_partida", "numero").distinct().groupBy(
        "codigo_partida").agg(F.count("*").alias("rondas"), F.max("numero").alias("ultima_ronda"),
                              F.count(F.when(is_checkpoint("numero"), 1)).alias("checkpoints"))
    p = memberships.select("codigo_partida", "alias").distinct().groupBy("codigo_partida").agg(
        F.count("*").alias("jugadores"))
    m = unique_messages(messages, "chat_id").groupBy(F.col("chat_id").alias("codigo_partida")).agg(
        F.count("*").alias("mensajes"))
    out = games.join(c, "codigo_partida", "left").join(r, "codigo_partida", "left") \
        .join(p, "codigo_partida", "left").join(m, "codigo_partida", "left")
    z = lambda col: F.coalesce(F.col(col), F.lit(0)).cast("long").alias(col)
    return out.select("codigo_partida", z("paises"), z("activos"), z("eliminados"), z("rondas"),
                      F.col("ultima_ronda").cast("int"), z("checkpoints"), z("jugadores"), z("mensajes"))


def player_activity(memberships: DataFrame, messages: DataFrame, countries: DataFrame,
                    achievements: DataFrame) -> DataFrame:
    """Per seated player: games, messages sent, likes and reports received, medals."""
    players = memberships.select("alias", "codigo_partida").distinct().groupBy("alias").agg(
        F.count("*").alias("partidas"))
    sent = unique_messages(messages.filter(F.col("remitente_alias").isNotNull()), "remitente_alias",
                           "interacciones.likes_usuarios", "interacciones.denuncias")
    sent = sent.groupBy(F.col("remitente_alias").alias("alias")).agg(
        F.count("*").alias("mensajes"), F.sum(array_len("likes_usuarios")).alias("likes_recibidos"),
        F.sum(array_len("denuncias")).alias("denuncias_recibidas"))
    medals = medals_per_player(memberships, countries, achievements)
    out = players.join(sent, "alias", "left").join(medals, "alias", "left")
    z = lambda col: F.coalesce(F.col(col), F.lit(0)).cast("long").alias(col)
    return out.select("alias", z("partidas"), z("mensajes"), z("likes_recibidos"),
                      z("denuncias_recibidas"),
                      F.coalesce("cantidad_medallas_obtenidas", F.lit(0)).cast("long").alias("medallas"))


def inactive_players(memberships: DataFrame, messages: DataFrame) -> DataFrame:
    """Players seated in a game who never sent a message in that game's chat.

    The chat side is reduced to distinct (chat, sender) pairs with map-side
    aggregation before the anti join, so message volume never reaches the join."""
    seats = memberships.select("codigo_partida", "alias", "id_pais", "fecha_union").dropDuplicates(
        ["codigo_partida", "alias"])
    talkers = messages.filter(F.col("remitente_alias").isNotNull()).select(
        F.col("chat_id").alias("codigo_partida"), F.col("remitente_alias").alias("alias")).distinct()
    return seats.join(talkers, ["codigo_partida", "alias"], "left_anti")


def resource_outlook(balances: DataFrame, catalog: DataFrame, countries: DataFrame,
                     building_lines: DataFrame) -> DataFrame:
    """Per game and catalog resource: stock held, and per-round base production of
    active countries, upkeep demand and building yields, with the net flow."""
    cat = catalog.select("codigo_partida", "id_recurso", "nombre", "tipo_recurso", "produccion_base").dropDuplicates(
        ["codigo_partida", "id_recurso"])
    acc = balances.select("codigo_partida", "id_pais", "id_recurso", "cantidad").dropDuplicates(
        ["codigo_partida", "id_pais", "id_recurso"])
    active = countries.filter(F.col("estado") == "ACTIVO").select("codigo_partida", "id_pais").distinct()
    stock = acc.join(active.withColumn("_a", F.lit(1)), ["codigo_partida", "id_pais"], "left").groupBy(
        "codigo_partida", "id_recurso").agg(F.sum("cantidad").alias("stock_total"),
                                            F.count("_a").alias("_active_accounts"))
    lines = building_lines.distinct().filter(F.col("tipo_linea").isin("costo_periodico", "produccion"))
    flows = lines.groupBy("codigo_partida", "id_recurso").agg(
        F.sum(F.when(F.col("tipo_linea") == "costo_periodico", F.col("cantidad"))).alias("mantenimiento"),
        F.sum(F.when(F.col("tipo_linea") == "produccion", F.col("cantidad"))).alias("rendimiento"))
    out = cat.join(stock, ["codigo_partida", "id_recurso"], "left").join(flows, ["codigo_partida", "id_recurso"], "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    produces = F.col("tipo_recurso").isin("consumo", "construccion")
    base = F.when(produces, z("produccion_base") * z("_active_accounts")).otherwise(F.lit(0)).cast("long")
    return out.select("codigo_partida", "id_recurso", "nombre", "tipo_recurso", z("stock_total").alias("stock_total"),
                      base.alias("produccion_base_ronda"), z("mantenimiento").alias("mantenimiento_ronda"),
                      z("rendimiento").alias("rendimiento_ronda"),
                      (base + z("rendimiento") - z("mantenimiento")).alias("flujo_neto_ronda"))
