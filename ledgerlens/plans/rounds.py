"""Round lifecycle for all games at once: closing the latest round (stock-style and
audit-style), opening the next one, and deleting a game with its dependent rows.

A close runs as phases; each phase is a set of joins over all games that yields
stock changes and ledger entries, and the stock is updated between phases because
later phases read it (upkeep is paid from the stock after base production, and
consumption uses what stock allows).
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_checkpoint
from ledgerlens.operators.cascade import Reference, delete_with_dependants
from ledgerlens.operators.ids import assign_ids
from ledgerlens.operators.settlement import apply_changes
from ledgerlens.operators.tables import keyed_update, materialize
from ledgerlens.plans import ledger as L
from ledgerlens.plans import production as P

ACCOUNT = ["codigo_partida", "id_pais", "id_recurso"]
LEDGER_COLUMNS = ["id_consumo_registro", "id_recurso", "id_pais", "codigo_partida", "id_ronda",
                  "unidades_consumidas", "unidades_producidas", "deuda_generada", "produccion_suspendida",
                  "produccion_disminuida", "observacion", "tipo_registro", "id_origen"]
# Each consumable is consumed this many times per checkpoint close.
CONSUMPTION_PASSES = 2


def entries(rows: DataFrame, kind, produced=None, consumed=None, debt=None, origin=None,
            note: str | None = None) -> DataFrame:
    """Ledger-shaped rows (without ids) from rows holding ``codigo_partida, id_pais,
    id_recurso, id_ronda``."""
    z = F.lit(0).cast("long")
    return rows.select(
        F.col("id_recurso").cast("long"), F.col("id_pais").cast("long"), "codigo_partida",
        F.col("id_ronda").cast("long"),
        (consumed if consumed is not None else z).cast("long").alias("unidades_consumidas"),
        (produced if produced is not None else z).cast("long").alias("unidades_producidas"),
        (debt if debt is not None else z).cast("long").alias("deuda_generada"),
        F.lit(None).cast("string").alias("produccion_suspendida"),
        F.lit(None).cast("string").alias("produccion_disminuida"),
        F.lit(note).cast("string").alias("observacion"),
        (kind if isinstance(kind, F.Column) else F.lit(kind)).alias("tipo_registro"),
        (origin if origin is not None else F.lit(None)).cast("long").alias("id_origen"))


def debt_kind(with_account: str) -> F.Column:
    """Entry kind of a shortfall debt: the settlement kind, or a debt without account."""
    return F.when(F.col("id_recurso").isNull(), F.lit("deuda_sin_cuenta")).otherwise(F.lit(with_account))


def number_entries(new: DataFrame, ledger: DataFrame, *ties: str) -> DataFrame:
    """Give new ledger entries ids after the ledger's highest id, game by game. ``ties`` order
    entries of the same round, kind, account and origin."""
    order = ["id_ronda", "tipo_registro", "id_pais", "id_recurso", "id_origen"]
    return assign_ids(new, ledger, "id_consumo_registro", ["codigo_partida"], order, ties=ties).select(*LEDGER_COLUMNS)


def changes_of(rows: DataFrame, amount: F.Column, phase: int, pos: F.Column | None = None) -> DataFrame:
    """Stock changes (ACCOUNT, seq, pos, delta) of one phase, in ``pos`` order."""
    return rows.select(*ACCOUNT, F.lit(phase).cast("long").alias("seq"),
                       (pos if pos is not None else F.lit(0)).cast("long").alias("pos"),
                       amount.cast("long").alias("delta"))


def closing_rounds(rounds: DataFrame) -> DataFrame:
    """Each game's latest round with whether it is a checkpoint."""
    return L.latest_rounds(rounds).withColumn("es_checkpoint", is_checkpoint("numero"))


def close_round_stock(balances: DataFrame, catalog: DataFrame, countries: DataFrame,
                      building_lines: DataFrame, rounds: DataFrame, ledger: DataFrame,
                      passes: int = CONSUMPTION_PASSES):
    """Stock-style close of every game's latest round.

    Phases: base production, upkeep, yields of active buildings; at checkpoints,
    ``passes`` consumption passes of each consumable (need = city blocks), then
    the PBN settlement (need 2,000, grant 10,000), debt compounding from ten
    rounds earlier, debt counters and eliminations. Returns (balances, new ledger
    entries, countries)."""
    caps = catalog.select("id_recurso", "codigo_partida",
                          (F.col("limite_produccion") * 3).alias("cap")).dropDuplicates(["id_recurso", "codigo_partida"])
    closing = closing_rounds(rounds)
    stock = balances.select(*ACCOUNT, "cantidad").dropDuplicates(ACCOUNT)
    active = countries.filter(F.col("estado") == "ACTIVO").select("codigo_partida", "id_pais").distinct()
    in_play = lambda df: df.join(active, ["codigo_partida", "id_pais"], "left_semi")
    logged = []

    base = materialize(in_play(P.base_production(stock, catalog, countries)), "round-base")
    stock = materialize(apply_changes(stock, changes_of(base, F.col("credito"), 1), caps), "round-close")
    logged.append(entries(base.join(closing, "codigo_partida"), "base", produced=F.col("credito")))

    status = P.charge_upkeep(building_lines, stock, catalog)
    status = status.join(active, ["codigo_partida", "id_pais"], "left_semi")
    debits = in_play(P.upkeep_debits(building_lines, stock, catalog))
    stock = materialize(apply_changes(stock, changes_of(debits, -F.col("debito"), 2, F.col("id_construccion")), caps), "round-close")
    yields = P.active_yields(building_lines, stock, status)
    stock = materialize(apply_changes(stock, changes_of(yields, F.col("cantidad"), 3, F.col("id_construccion")), caps), "round-close")

    cps = closing.filter("es_checkpoint").select("codigo_partida", "id_ronda", "numero")
    kinds = catalog.select("id_recurso", "codigo_partida", "tipo_recurso").dropDuplicates(["id_recurso", "codigo_partida"])
    blocks = countries.filter(F.col("estado") == "ACTIVO").select(
        "codigo_partida", "id_pais", F.round("manzanas_ciudad", 0).cast("long").alias("need")).dropDuplicates(
        ["codigo_partida", "id_pais"])
    numbered = L.numbered_entries(ledger, rounds, "id_pais", "id_recurso", "tipo_registro", "id_origen",
                                  "deuda_generada")
    settlements = []
    for step in range(1, passes + 2):
        pbn = step == passes + 1
        acc = stock.join(kinds.filter(F.col("tipo_recurso") == ("pbn" if pbn else "consumo")),
                         ["id_recurso", "codigo_partida"], "left_semi").join(cps, "codigo_partida")
        if pbn:
            acc = acc.join(active, ["codigo_partida", "id_pais"], "left_semi").withColumn("need", F.lit(L.PBN_MINIMUM).cast("long"))
            grant = F.lit(P.PBN_GRANT)
        else:
            acc = acc.join(blocks.filter(F.col("need").isNotNull()), ["codigo_partida", "id_pais"])
            grant = F.lit(0)
        acc = acc.withColumn("usado", F.least("need", "cantidad")).withColumn(
            "gap", F.greatest(F.lit(0).cast("long"), F.col("need") - F.col("cantidad")))
        kind = "consumo_pbn" if pbn else "consumo"
        origin = F.lit(None).cast("long") if pbn else F.lit(step).cast("long")
        earlier = numbered.filter(F.col("tipo_registro") == kind).select(
            *ACCOUNT, F.col("numero").alias("_n"), F.col("id_origen").alias("_o"),
            F.col("deuda_generada").alias("_prev")).groupBy(*ACCOUNT, "_n", "_o").agg(F.max("_prev").alias("_prev"))
        acc = acc.withColumn("_n", F.col("numero") - 10)
        if pbn:
            acc = acc.join(earlier.filter(F.col("_o").isNull()).drop("_o"), [*ACCOUNT, "_n"], "left")
        else:
            acc = acc.withColumn("_o", origin).join(earlier, [*ACCOUNT, "_n", "_o"], "left")
        debt = F.when(F.col("gap") > 0, F.col("gap") + F.round(F.coalesce("_prev", F.lit(0)).cast("decimal(30,0)")
                                                                * F.lit(Decimal("1.5")), 0)).otherwise(0)
        # Stock, log and counters all follow from these rows.
        acc = materialize(acc.withColumn("deuda", debt.cast("long")).withColumn("_step", F.lit(step)).select(
            *ACCOUNT, "id_ronda", "usado", "deuda", "_step"), "round-settled")
        settled = acc.select(*ACCOUNT, "id_ronda", "usado", "deuda", "_step", origin.alias("id_origen"))
        settlements.append(settled)
        logged.append(entries(settled, kind, consumed=F.col("usado"), debt=F.col("deuda"), origin=F.col("id_origen")))
        stock = materialize(apply_changes(stock, changes_of(acc, grant - F.col("usado"), 3 + step), caps), "round-close")

    settled = reduce(DataFrame.unionByName, settlements)
    per_country = settled.groupBy("codigo_partida", "id_pais").agg(
        F.count("*").alias("_n"),
        F.max(F.when(F.col("deuda") == 0, F.struct("_step", "id_recurso"))).alias("_last_clean"))
    after = settled.join(per_country, ["codigo_partida", "id_pais"]).filter(
        (F.col("deuda") > 0) & (F.col("_last_clean").isNull()
                                | (F.struct("_step", "id_recurso") > F.col("_last_clean"))))
    after = after.groupBy("codigo_partida", "id_pais").agg(F.count("*").alias("_after"))
    c = countries.dropDuplicates(["codigo_partida", "id_pais"]).join(per_country, ["codigo_partida", "id_pais"], "left") \
        .join(after, ["codigo_partida", "id_pais"], "left")
    counter = (F.when(F.col("_n").isNull(), F.col("contador_rondas_deuda"))
               .when(F.col("_last_clean").isNull(), F.col("contador_rondas_deuda") + F.col("_n"))
               .otherwise(F.coalesce("_after", F.lit(0)))).cast("int")
    c = c.withColumn("contador_rondas_deuda", counter).drop("_n", "_last_clean", "_after")
    at_cp = c.join(cps.select("codigo_partida"), "codigo_partida", "left_semi").select("codigo_partida", "id_pais")
    eliminated = L.counter_elimination(c.join(at_cp, ["codigo_partida", "id_pais"], "left_semi")).filter("cambiado")
    c = c.join(eliminated.select("codigo_partida", "id_pais", F.col("estado").alias("_e")),
               ["codigo_partida", "id_pais"], "left").withColumn("estado", F.coalesce("_e", "estado")).drop("_e")
    new_entries = materialize(P.flagged(reduce(DataFrame.unionByName, logged), stock, catalog), "round-entries")
    return stock, number_entries(new_entries, ledger), c


def close_round_audit(balances: DataFrame, catalog: DataFrame, countries: DataFrame,
                      building_lines: DataFrame, rounds: DataFrame, ledger: DataFrame,
                      memberships: DataFrame, now: F.Column | None = None):
    """Audit-style close of every game's latest round: logged building yields, PBN
    grants at checkpoints, PBN and staple shortfall debts, streak eliminations,
    upkeep debits and the end stamp. Returns (balances, new ledger entries, rounds,
    memberships).

    ``ledger`` may hold repeated entries. It is summed up once, and what several outputs
    need is stored, so the long ledger is not shuffled again for each of them."""
    now = now if now is not None else F.localtimestamp()
    caps = catalog.select("id_recurso", "codigo_partida",
                          (F.col("limite_produccion") * 3).alias("cap")).dropDuplicates(["id_recurso", "codigo_partida"])
    closing = closing_rounds(rounds)
    stock = balances.select(*ACCOUNT, "cantidad").dropDuplicates(ACCOUNT)
    past = materialize(L.round_totals(ledger, "produccion_construccion", "pbn"), "round-ledger")
    built = materialize(P.building_production(building_lines, stock, past, rounds), "round-built")
    granted = materialize(P.periodic_grant(stock, catalog, past, rounds), "round-granted")
    debits = P.upkeep_debits(building_lines, stock, catalog)
    changes = (changes_of(built, F.col("unidades_producidas"), 1, F.col("id_construccion"))
               .unionByName(changes_of(granted, F.col("unidades_producidas"), 2))
               .unionByName(changes_of(debits, -F.col("debito"), 3, F.col("id_construccion"))))
    stock = materialize(apply_changes(stock, changes, caps), "round-close")
    cp = closing.filter("es_checkpoint").select("codigo_partida", F.col("numero").alias("checkpoint"), "id_ronda")
    pbn = L.pbn_shortfall(past, rounds, balances, countries, catalog).join(cp, ["codigo_partida", "checkpoint"])
    staples = L.staple_shortfall(past, rounds, balances, countries, catalog).join(cp, ["codigo_partida", "checkpoint"])
    out = materialize(L.long_streaks(past, rounds, balances, countries, catalog).join(
        cp, ["codigo_partida", "checkpoint"]), "round-out")
    logged = (entries(built, "produccion_construccion", produced=F.col("unidades_producidas"), origin=F.col("id_construccion"))
              .unionByName(entries(granted, "pbn", produced=F.col("unidades_producidas")))
              .unionByName(entries(pbn, debt_kind("consumo_pbn"), debt=F.col("deuda")))
              .unionByName(entries(staples, debt_kind("consumo"), debt=F.col("deuda")))
              .unionByName(entries(out.withColumn("id_recurso", F.lit(None).cast("long")), "eliminacion")))
    stamped = rounds.join(closing.select("codigo_partida", "id_ronda").withColumn("_closing", F.lit(True)),
                          ["codigo_partida", "id_ronda"], "left").withColumn(
        "fecha_fin", F.when(F.col("_closing"), now.cast("timestamp_ntz")).otherwise(F.col("fecha_fin"))).drop("_closing")
    seated = memberships.join(out.select("codigo_partida", "id_pais"), ["codigo_partida", "id_pais"], "left_anti")
    new_entries = materialize(P.flagged(logged, stock, catalog), "round-entries")
    return stock, number_entries(new_entries, ledger, "deuda_generada"), stamped.select(*rounds.columns), seated


def set_turns(games: DataFrame, turns: DataFrame) -> DataFrame:
    """``games`` with their current turn taken from ``turns`` (codigo_partida, turno); games
    without one there keep theirs."""
    return keyed_update(games, turns.where("turno is not null"), ["codigo_partida"], {"turno_actual": F.col("turno").cast("int")})


def closed_turns(rounds: DataFrame) -> DataFrame:
    """The stock-style close sets a game's turn to the number of the closed round."""
    return L.latest_rounds(rounds).select("codigo_partida", F.col("numero").alias("turno"))


def following_turns(games: DataFrame, rounds: DataFrame) -> DataFrame:
    """The audit-style close adds one to a game's turn, where no turn counts as 0."""
    return games.join(rounds.select("codigo_partida").distinct(), "codigo_partida", "left_semi").select(
        "codigo_partida", (F.coalesce("turno_actual", F.lit(0)) + 1).alias("turno"))


def played_rounds(rounds: DataFrame, decisions: DataFrame, balances: DataFrame, entries: DataFrame, countries: DataFrame,
                  opened: DataFrame) -> DataFrame:
    """What one turn did in each game: the closed round, requests by outcome, stock and debt
    after the close, countries still in play, and the number of the new round."""
    game = "codigo_partida"
    parts = [
        decisions.groupBy(game).agg(F.count_if(F.col("status") == "ACCEPTED").alias("aceptadas"),
                                    F.count_if(F.col("status") == "REJECTED").alias("rechazadas")),
        balances.groupBy(game).agg(F.sum("cantidad").alias("saldo_total")),
        entries.groupBy(game).agg(F.sum("deuda_generada").alias("deuda")),
        countries.dropDuplicates([game, "id_pais"]).groupBy(game).agg(F.count_if(F.col("estado") == "ACTIVO").alias("activos"))]
    result = L.latest_rounds(rounds).select(game, "numero")
    for part in parts:
        result = result.join(part, game, "left")
    counts = ["aceptadas", "rechazadas", "saldo_total", "deuda", "activos"]
    return result.join(opened.select(game, F.col("numero").alias("numero_nuevo")), game).select(
        game, "numero", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "numero_nuevo")


def open_next_round(rounds: DataFrame, now: F.Column | None = None) -> DataFrame:
    """The next round of every game: number after its highest, ids after the highest."""
    now = now if now is not None else F.localtimestamp()
    nxt = rounds.groupBy("codigo_partida").agg((F.coalesce(F.max("numero"), F.lit(0)) + 1).cast("int").alias("numero"))
    numbered = assign_ids(nxt.withColumn("_g", F.lit(0)), rounds, "id_ronda", ["_g"], ["codigo_partida"])
    return numbered.select("codigo_partida", "id_ronda", "numero", now.cast("timestamp_ntz").alias("fecha_inicio"),
                           F.lit(None).cast("timestamp_ntz").alias("fecha_fin"))


# What depends on a country. Its accounts, achievements and buildings go with it, and so do the
# ledger entries of its accounts; seated players and the cost lines of its buildings block.
COUNTRY, ENTRY = ("codigo_partida", "id_pais"), ("id_consumo_registro",)
OF_COUNTRY = [
    Reference("miembros", "memberships", "countries", COUNTRY, ("alias", "codigo_partida"), blocks=True),
    Reference("lineas", "building_lines", "countries", COUNTRY, ("id_construccion", "tipo_linea", "id_recurso", "cantidad"),
              blocks=True, where="tipo_linea is not null"),
    Reference("cuentas", "balances", "countries", COUNTRY, tuple(ACCOUNT)),
    Reference("logros", "achievements", "countries", COUNTRY, ("id_logro", "id_pais", "codigo_partida")),
    Reference("construcciones", "building_lines", "countries", COUNTRY, ("id_construccion",)),
    Reference("asientos", "resource_ledger", "cuentas", tuple(ACCOUNT), ENTRY)]


def delete_eliminated_countries(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete countries in state ELIMINADO with what depends on them; returns the counts for
    each and the tables that are left."""
    roots = tables["countries"].where("estado = 'ELIMINADO'").select(*COUNTRY).distinct()
    report, left = delete_with_dependants(tables, "countries", roots, OF_COUNTRY)
    result = F.when(F.col("blocked"), "BLOQUEADO").otherwise("BORRADO").alias("resultado")
    return report.select(*COUNTRY, result, *[ref.name for ref in OF_COUNTRY]), left


CASCADE_TABLES = ["countries", "resource_catalog", "rounds", "memberships", "achievements", "balances",
                  "resource_ledger", "building_lines"]


def cascade_plan(tables: dict[str, DataFrame], game: str) -> tuple[DataFrame, DataFrame]:
    """Rows each table would lose when ``game`` is deleted, and the blocking rows
    (cost, upkeep and yield lines of the game's buildings)."""
    of_game = lambda name: tables[name].filter(F.col("codigo_partida") == game)
    blockers = of_game("building_lines").filter(F.col("tipo_linea").isNotNull())
    counts = [of_game(n).agg(F.count("*").alias("filas")).select(F.lit(n).alias("tabla"), "filas")
              for n in CASCADE_TABLES[:-1]]
    counts.append(of_game("building_lines").filter(F.col("tipo_linea").isNull()).agg(
        F.count("*").alias("filas")).select(F.lit("building_lines").alias("tabla"), "filas"))
    return reduce(DataFrame.unionByName, counts), blockers
