"""Per-round production, upkeep and consumption, and stock checks.

Each job returns the rows it credits, debits or decides; the round-close jobs in
``rounds`` compose them and write the changed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import is_checkpoint
from ledgerlens.operators.balances import capped_running_balance, storage_cap
from ledgerlens.plans.ledger import ACCOUNT, latest_rounds, unique_entries

# Units granted to every PBN account at each checkpoint.
PBN_GRANT = 10000
# Remark appended to a ledger entry that produced above its resource's limit.
OVERPRODUCTION_NOTE = " Sobreproduccion: se suspende produccion para la proxima ronda."


def _accounts(balances: DataFrame) -> DataFrame:
    return balances.select(*ACCOUNT, "cantidad").dropDuplicates(ACCOUNT)


def _lines(building_lines: DataFrame, kind: str) -> DataFrame:
    return building_lines.filter(F.col("tipo_linea") == kind).select(
        "id_construccion", "codigo_partida", "id_pais", "id_construccion_tipo", "categoria",
        "id_recurso", "cantidad").distinct()


def base_production(balances: DataFrame, catalog: DataFrame, countries: DataFrame) -> DataFrame:
    """Base production of each active country's non-PBN accounts for one round."""
    active = countries.filter(F.col("estado") == "ACTIVO").select("codigo_partida", "id_pais").distinct()
    kinds = catalog.filter(F.col("tipo_recurso").isin("consumo", "construccion")).select(
        "id_recurso", "codigo_partida", "produccion_base").dropDuplicates(["id_recurso", "codigo_partida"])
    acc = balances.select(*ACCOUNT).distinct().join(active, ["codigo_partida", "id_pais"], "left_semi")
    out = acc.join(kinds, ["id_recurso", "codigo_partida"])
    return out.select(*ACCOUNT, F.col("produccion_base").cast("long").alias("credito"))


def upkeep_lines(building_lines: DataFrame, balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counted upkeep lines with the owner's opening balance and whether each is paid
    (opening balance covers it; lines do not see each other's debits)."""
    cat = catalog.select("id_recurso", "codigo_partida").distinct()
    lines = _lines(building_lines, "costo_periodico").join(cat, ["id_recurso", "codigo_partida"], "left_semi")
    lines = lines.withColumnRenamed("cantidad", "costo").join(_accounts(balances), ACCOUNT)
    return lines.withColumn("pagada", F.col("cantidad") >= F.col("costo"))


def charge_upkeep(building_lines: DataFrame, balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per building with counted upkeep: active when every line is paid."""
    lines = upkeep_lines(building_lines, balances, catalog)
    return lines.groupBy("id_construccion", "codigo_partida", "id_pais").agg(
        F.bool_and("pagada").alias("activo"),
        F.count(F.when(F.col("pagada"), 1)).cast("int").alias("lineas_pagadas"),
        F.coalesce(F.sum(F.when(F.col("pagada"), F.col("costo"))), F.lit(0)).cast("long").alias("total_debitado"))


def upkeep_debits(building_lines: DataFrame, balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Paid upkeep lines to debit, one row per line (the storage cap applies after
    each): ``codigo_partida, id_pais, id_recurso, id_construccion, debito``."""
    lines = upkeep_lines(building_lines, balances, catalog).filter(F.col("pagada"))
    return lines.select(*ACCOUNT, "id_construccion", F.col("costo").alias("debito"))


def active_yields(building_lines: DataFrame, balances: DataFrame, status: DataFrame) -> DataFrame:
    """Yield lines of active buildings to existing accounts, one row per line."""
    active = status.filter(F.col("activo")).select("id_construccion", "codigo_partida", "id_pais")
    y = _lines(building_lines, "produccion").join(active, ["id_construccion", "codigo_partida", "id_pais"], "left_semi")
    return y.join(balances.select(*ACCOUNT).distinct(), ACCOUNT, "left_semi")


def active_production(building_lines: DataFrame, balances: DataFrame, catalog: DataFrame,
                      status: DataFrame | None = None) -> DataFrame:
    """Yields of active buildings, any category, credited to the owners' existing accounts."""
    if status is None:
        status = charge_upkeep(building_lines, balances, catalog)
    y = active_yields(building_lines, balances, status)
    return y.groupBy(*ACCOUNT).agg(F.sum("cantidad").cast("long").alias("credito"))


def building_production(building_lines: DataFrame, balances: DataFrame, ledger: DataFrame,
                        rounds: DataFrame) -> DataFrame:
    """Yields of production-category buildings for each game's latest round, once per
    building, account and round (entries already logged are skipped)."""
    latest = latest_rounds(rounds).select("codigo_partida", "id_ronda")
    y = _lines(building_lines, "produccion").filter(F.col("categoria") == "produccion")
    y = y.join(balances.select(*ACCOUNT).distinct(), ACCOUNT, "left_semi").join(latest, "codigo_partida")
    logged = ledger.filter(F.col("tipo_registro") == "produccion_construccion").select(
        *ACCOUNT, "id_ronda", F.col("id_origen").alias("id_construccion"))
    y = y.join(logged, [*ACCOUNT, "id_ronda", "id_construccion"], "left_anti")
    return y.select("codigo_partida", "id_ronda", "id_construccion", "id_pais", "id_recurso",
                    F.col("cantidad").alias("unidades_producidas"))


def periodic_grant(balances: DataFrame, catalog: DataFrame, ledger: DataFrame, rounds: DataFrame,
                   amount: int = PBN_GRANT) -> DataFrame:
    """At checkpoints, ``amount`` once to every PBN account, whatever the country's state."""
    latest = latest_rounds(rounds).filter(is_checkpoint("numero")).select("codigo_partida", "id_ronda")
    pbn = catalog.filter(F.col("tipo_recurso") == "pbn").select("id_recurso", "codigo_partida").distinct()
    acc = balances.select(*ACCOUNT).distinct().join(pbn, ["id_recurso", "codigo_partida"], "left_semi")
    acc = acc.join(latest, "codigo_partida")
    logged = ledger.filter(F.col("tipo_registro") == "pbn").select(*ACCOUNT, "id_ronda")
    acc = acc.join(logged, [*ACCOUNT, "id_ronda"], "left_anti")
    return acc.select("codigo_partida", "id_ronda", "id_pais", "id_recurso",
                      F.lit(amount).cast("long").alias("unidades_producidas"))


def settle_consumption(balances: DataFrame, catalog: DataFrame, countries: DataFrame,
                       grant: int = 0) -> DataFrame:
    """One consumption pass of every active country's consumables (need = city blocks)."""
    c = countries.filter((F.col("estado") == "ACTIVO") & F.col("manzanas_ciudad").isNotNull()).select(
        "codigo_partida", "id_pais", F.round("manzanas_ciudad", 0).cast("long").alias("necesidad")
    ).dropDuplicates(["codigo_partida", "id_pais"])
    cons = catalog.filter(F.col("tipo_recurso") == "consumo").select("id_recurso", "codigo_partida").distinct()
    acc = _accounts(balances).join(cons, ["id_recurso", "codigo_partida"], "left_semi").join(
        c, ["codigo_partida", "id_pais"])
    return acc.select(*ACCOUNT, "necesidad",
                      F.least("necesidad", "cantidad").alias("usado"),
                      F.greatest(F.lit(0).cast("long"), F.col("necesidad") - F.col("cantidad")).alias("deuda"),
                      (F.col("cantidad") + F.lit(grant) - F.least("necesidad", "cantidad")).alias("saldo_nuevo"))


def cap_balances(balances: DataFrame, ledger: DataFrame, rounds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply each game's latest-round ledger changes in id order, clamping to the
    storage cap after every change; one row per changed account."""
    latest = latest_rounds(rounds).select("codigo_partida", "id_ronda")
    e = ledger.filter(F.col("id_recurso").isNotNull()).join(latest, ["codigo_partida", "id_ronda"])
    e = unique_entries(e, *ACCOUNT, "unidades_producidas", "unidades_consumidas")
    acc = _accounts(balances).withColumnRenamed("cantidad", "opening")
    caps = catalog.select("id_recurso", "codigo_partida",
                          storage_cap(F.col("limite_produccion")).alias("cap")).dropDuplicates(
        ["id_recurso", "codigo_partida"])
    ch = e.select(*ACCOUNT, "id_consumo_registro",
                  (F.col("unidades_producidas") - F.col("unidades_consumidas")).alias("change"))
    ch = ch.join(acc, ACCOUNT).join(caps, ["id_recurso", "codigo_partida"], "left")
    steps = capped_running_balance(ch, ACCOUNT, ["id_consumo_registro"])
    return steps.groupBy(*ACCOUNT).agg(
        F.first("opening").alias("saldo_inicial"),
        F.max_by("balance", "id_consumo_registro").alias("saldo_final"),
        F.count("*").alias("n_cambios"), F.bool_or("clamped").alias("recortado"))


def flagged(entries: DataFrame, balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """``entries`` with the flag and the remark of overproduction: one that produced above its
    resource's limit gets 'S' and a note, other producing ones with a null flag 'N'."""
    limits = catalog.select("id_recurso", "codigo_partida", "limite_produccion").dropDuplicates(
        ["id_recurso", "codigo_partida"])
    limits = limits.join(balances.select(*ACCOUNT).distinct(), ["id_recurso", "codigo_partida"])
    checked = (F.col("unidades_producidas") > 0) & F.col("limite_produccion").isNotNull()
    over = checked & (F.col("unidades_producidas") > F.col("limite_produccion"))
    flag = (F.when(over, F.lit("S"))
            .when(checked & F.col("produccion_suspendida").isNull(), F.lit("N"))
            .otherwise(F.col("produccion_suspendida")))
    note = F.when(over, F.concat(F.coalesce("observacion", F.lit("")), F.lit(OVERPRODUCTION_NOTE))
                  ).otherwise(F.col("observacion"))
    return entries.join(limits, ACCOUNT, "left").withColumns(
        {"produccion_suspendida": flag, "observacion": note}).select(*entries.columns)


def flag_overproduction(ledger: DataFrame, balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag and remark of every stored entry (see ``flagged``)."""
    entries = unique_entries(ledger, *ACCOUNT, "unidades_producidas", "produccion_suspendida", "observacion")
    return flagged(entries, balances, catalog).select("id_consumo_registro", "produccion_suspendida", "observacion")


NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def reward_items(rewards: DataFrame, text_col: str = "recompensa") -> DataFrame:
    """Explode reward text into ordered items.

    Spaces are removed, the text is split on commas (``posicion`` counts every piece,
    empty ones included) and each piece with a colon is split at its first colon
    into a resource id and a quantity, each rounded half away from zero; a part that
    is not a decimal number is null and the item is not ``valido``."""
    pieces = rewards.select("*", F.posexplode(F.split(F.replace(F.col(text_col), F.lit(" "), F.lit("")),
                                                      ",")).alias("_pos", "_piece"))
    pieces = pieces.filter(F.col("_piece").contains(":"))
    left = F.substring_index("_piece", ":", 1)
    right = F.expr("substring(_piece, instr(_piece, ':') + 1)")

    pieces = pieces.withColumn("_l", left).withColumn("_r", right)
    as_num = lambda c: F.when(F.col(c).rlike(NUMBER),
                              F.round(F.col(c).try_cast("decimal(38,10)"), 0).try_cast("long"))
    out = pieces.withColumn("id_recurso", as_num("_l")).withColumn("cantidad", as_num("_r"))
    out = out.withColumn("posicion", (F.col("_pos") + 1).cast("int")).withColumn(
        "valido", F.col("id_recurso").isNotNull() & F.col("cantidad").isNotNull())
    return out.drop("_pos", "_piece", "_l", "_r")


def explode_rewards(achievements: DataFrame) -> DataFrame:
    a = achievements.select("id_logro", "id_pais", "codigo_partida", "recompensa").dropDuplicates(
        ["id_logro", "id_pais", "codigo_partida"])
    return reward_items(a).select("id_logro", "id_pais", "codigo_partida", "posicion", "id_recurso",
                                  "cantidad", "valido")


# Ordered admission fold: each line is debited only when the running balance covers
# it; refused lines use no stock. After a debit the balance is lowered to the cap.
_ADMIT_FOLD = """
aggregate(
  lines,
  named_struct('bal', CAST(opening AS BIGINT),
               'out', CAST(array() AS ARRAY<STRUCT<id_construccion: BIGINT, ok: BOOLEAN, saldo: BIGINT>>)),
  (acc, x) -> named_struct(
      'bal', CASE WHEN acc.bal >= x.cantidad
                  THEN CASE WHEN cap IS NOT NULL AND acc.bal - x.cantidad > cap THEN cap ELSE acc.bal - x.cantidad END
                  ELSE acc.bal END,
      'out', array_append(acc.out, named_struct(
          'id_construccion', x.id_construccion, 'ok', acc.bal >= x.cantidad,
          'saldo', CASE WHEN acc.bal >= x.cantidad
                        THEN CASE WHEN cap IS NOT NULL AND acc.bal - x.cantidad > cap THEN cap ELSE acc.bal - x.cantidad END
                        ELSE acc.bal END))),
  acc -> acc.out)
"""


def admit_cost_lines(building_lines: DataFrame, balances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replay initial-cost lines per account in building order against current stock."""
    lines = _lines(building_lines, "costo_inicial")
    acc = _accounts(balances).withColumnRenamed("cantidad", "opening")
    caps = catalog.select("id_recurso", "codigo_partida",
                          storage_cap(F.col("limite_produccion")).alias("cap")).dropDuplicates(
        ["id_recurso", "codigo_partida"])
    known = lines.join(acc, ACCOUNT)
    folded = (known.groupBy(*ACCOUNT).agg(
        F.first("opening").alias("opening"),
        F.array_sort(F.collect_list(F.struct("id_construccion", "cantidad"))).alias("lines"))
        .join(caps, ["id_recurso", "codigo_partida"], "left")
        .select(*ACCOUNT, F.explode(F.expr(_ADMIT_FOLD)).alias("d")))
    decided = folded.select(
        "d.id_construccion", "id_recurso", "id_pais", "codigo_partida",
        F.when(F.col("d.ok"), "ACCEPTED").otherwise("REJECTED").alias("status"),
        F.when(F.col("d.ok"), F.lit(None).cast("string")).otherwise(F.lit("-20030")).alias("error_code"),
        F.col("d.saldo").alias("saldo_despues"))
    missing = lines.join(acc, ACCOUNT, "left_anti").select(
        "id_construccion", "id_recurso", "id_pais", "codigo_partida",
        F.lit("REJECTED").alias("status"), F.lit("-20031").alias("error_code"),
        F.lit(None).cast("long").alias("saldo_despues"))
    return decided.unionByName(missing)


def reference_buildings(building_lines: DataFrame) -> DataFrame:
    """Per game and building type, the lowest building id (any owner)."""
    return building_lines.groupBy("codigo_partida", "id_construccion_tipo").agg(
        F.min("id_construccion").alias("id_construccion"))


def build_quotes(requests: DataFrame, building_lines: DataFrame, balances: DataFrame) -> DataFrame:
    """Cost lines each build request would pay, beside the requester's stock."""
    r = requests.filter(F.col("tipo_solicitud") == "construccion").select(
        "seq", "codigo_partida", "id_pais", "id_construccion_tipo").dropDuplicates(["seq"])
    ref = reference_buildings(building_lines)
    costs = _lines(building_lines, "costo_inicial").select(
        "id_construccion", "id_recurso", F.col("cantidad").alias("cantidad_requerida"))
    q = r.join(ref, ["codigo_partida", "id_construccion_tipo"]).join(costs, "id_construccion")
    stock = _accounts(balances).withColumnRenamed("cantidad", "cantidad_disponible")
    q = q.join(stock, ACCOUNT, "left")
    return q.select("seq", "id_recurso", "id_construccion", "cantidad_requerida",
                    F.coalesce("cantidad_disponible", F.lit(0)).alias("cantidad_disponible"))
