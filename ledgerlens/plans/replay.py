"""Replay of every game's rounds from opening stock with the stock-style close.

Countries never interact during a close (production, upkeep, yields, consumption,
debt and counters all stay within one country), so the replay is an ordered fold per
country: rows are grouped by (game, country) and each group, holding one country's
accounts, building lines and its game's round list, is folded round by round with
``applyInPandas``. Groups are independent and bounded, so the work spreads over
every country of every game.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import is_checkpoint
from ledgerlens.plans.ledger import PBN_MINIMUM
from ledgerlens.plans.production import PBN_GRANT
from ledgerlens.plans.rounds import CONSUMPTION_PASSES

COUNTRY = ["codigo_partida", "id_pais"]
PIECES = ("cuenta", "mantenimiento", "produccion", "ronda", "pais")

# The fold runs in Python workers; shipping this module's code with the task means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLAY_SCHEMA = ("codigo_partida string, id_pais long, paso int, id_ronda long, numero int, id_recurso long, "
                 "tipo_registro string, id_origen long, unidades_producidas long, unidades_consumidas long, "
                 "deuda_generada long, saldo long, estado string, contador int")


def _pieces(balances, catalog, countries, building_lines, rounds) -> DataFrame:
    """One tagged row per account, upkeep line, yield line, round and country."""
    cols = ["pieza", *COUNTRY, "id_recurso", "cantidad", "tipo_recurso", "base", "cap",
            "id_construccion", "id_ronda", "numero", "estado", "contador", "necesidad"]
    cat = catalog.select("id_recurso", "codigo_partida", "tipo_recurso", F.col("produccion_base").alias("base"),
                         (F.col("limite_produccion") * 3).alias("cap")).dropDuplicates(["id_recurso", "codigo_partida"])
    acc = balances.select(*COUNTRY, "id_recurso", "cantidad").dropDuplicates([*COUNTRY, "id_recurso"]).join(
        cat, ["id_recurso", "codigo_partida"], "left").withColumn("pieza", F.lit("cuenta"))
    lines = building_lines.filter(F.col("tipo_linea").isin("costo_periodico", "produccion")).select(
        *COUNTRY, "id_recurso", "cantidad", "id_construccion",
        F.when(F.col("tipo_linea") == "costo_periodico", "mantenimiento").otherwise("produccion").alias("pieza")).distinct()
    r = rounds.filter(F.col("numero").isNotNull()).select("codigo_partida", "id_ronda", "numero")
    c = countries.dropDuplicates(COUNTRY)
    rr = c.select(*COUNTRY).join(r, "codigo_partida").withColumn("pieza", F.lit("ronda"))
    cc = c.select(*COUNTRY, "estado", F.col("contador_rondas_deuda").alias("contador"),
                  F.round("manzanas_ciudad", 0).cast("long").alias("necesidad")).withColumn("pieza", F.lit("pais"))
    frames = [acc, lines, rr, cc]
    out = None
    for f in frames:
        full = f.select(*[F.col(x) if x in f.columns else F.lit(None).alias(x) for x in cols])
        out = full if out is None else out.unionByName(full)
    return out.select(
        "pieza", "codigo_partida", F.col("id_pais").cast("long"), F.col("id_recurso").cast("long"),
        F.col("cantidad").cast("long"), F.col("tipo_recurso").cast("string"), F.col("base").cast("long"),
        F.col("cap").cast("long"), F.col("id_construccion").cast("long"), F.col("id_ronda").cast("long"),
        F.col("numero").cast("int"), F.col("estado").cast("string"), F.col("contador").cast("int"),
        F.col("necesidad").cast("long"))


def _fold_country(rows: pd.DataFrame, passes: int) -> pd.DataFrame:
    """Close every round of one country in order and log what each close does."""
    game, country = rows["codigo_partida"].iloc[0], int(rows["id_pais"].iloc[0])
    accounts = rows[rows.pieza == "cuenta"]
    stock = {int(a.id_recurso): int(a.cantidad) for a in accounts.itertuples()}
    kind = {int(a.id_recurso): a.tipo_recurso for a in accounts.itertuples()}
    base = {int(a.id_recurso): (0 if pd.isna(a.base) else int(a.base)) for a in accounts.itertuples()}
    cap = {int(a.id_recurso): (None if pd.isna(a.cap) else int(a.cap)) for a in accounts.itertuples()}
    in_catalog = [res for res in stock if cap[res] is not None]
    # Lines without a quantity are ignored, as the aggregates of the batch close ignore nulls.
    upkeep = rows[(rows.pieza == "mantenimiento") & rows.id_recurso.isin(in_catalog) & rows.cantidad.notna()]
    yields = rows[(rows.pieza == "produccion") & rows.id_recurso.isin(list(stock)) & rows.cantidad.notna()]
    info = rows[rows.pieza == "pais"]
    estado = info.estado.iloc[0] if len(info) else None
    counter = int(info.contador.iloc[0]) if len(info) and not pd.isna(info.contador.iloc[0]) else 0
    need = None if not len(info) or pd.isna(info.necesidad.iloc[0]) else int(info.necesidad.iloc[0])
    rounds = rows[rows.pieza == "ronda"].sort_values(["numero", "id_ronda"])
    debts: dict[tuple, int] = {}
    out = []

    def change(res, delta):
        v = stock[res] + delta
        c = cap.get(res)
        stock[res] = c if c is not None and v > c else v

    def log(r, res, kind_, origin=None, made=0, used=0, debt=0):
        out.append((game, country, len(out) + 1, int(r.id_ronda), int(r.numero), res, kind_, origin, made, used, debt,
                    stock.get(res) if res is not None else None, estado, counter))

    for r in rounds.itertuples():
        if estado != "ACTIVO":
            continue
        for res in sorted(stock):
            if kind[res] in ("consumo", "construccion"):
                change(res, base[res])
                log(r, res, "base", made=base[res])
        opening = dict(stock)
        paid = {}
        for line in upkeep.sort_values(["id_construccion", "id_recurso"]).itertuples():
            b, res, cost = int(line.id_construccion), int(line.id_recurso), int(line.cantidad)
            ok = opening[res] >= cost
            paid[b] = paid.get(b, True) and ok
            if ok:
                change(res, -cost)
                log(r, res, "mantenimiento", origin=b, used=cost)
        for line in yields.sort_values(["id_construccion", "id_recurso"]).itertuples():
            b, res = int(line.id_construccion), int(line.id_recurso)
            if paid.get(b):
                change(res, int(line.cantidad))
                log(r, res, "produccion_construccion", origin=b, made=int(line.cantidad))
        if not (r.numero > 0 and r.numero % 10 == 0):
            continue
        plan = [(p, "consumo", need) for p in range(1, passes + 1)] + [(None, "consumo_pbn", PBN_MINIMUM)]
        for step, kind_, amount in plan:
            if amount is None:
                continue
            for res in sorted(stock):
                if kind[res] != ("pbn" if kind_ == "consumo_pbn" else "consumo"):
                    continue
                used, gap = min(amount, stock[res]), max(0, amount - stock[res])
                prev = debts.get((res, step, int(r.numero) - 10), 0)
                debt = gap + prev + (prev + 1) // 2 if gap > 0 else 0
                debts[(res, step, int(r.numero))] = debt
                change(res, (PBN_GRANT if kind_ == "consumo_pbn" else 0) - used)
                counter = counter + 1 if debt > 0 else 0
                log(r, res, kind_, origin=step, used=used, debt=debt)
        if counter >= 3:
            estado = "ELIMINADO"
    cols = ["codigo_partida", "id_pais", "paso", "id_ronda", "numero", "id_recurso", "tipo_registro", "id_origen",
            "unidades_producidas", "unidades_consumidas", "deuda_generada", "saldo", "estado", "contador"]
    return pd.DataFrame(out, columns=cols).astype({"id_recurso": "Int64", "id_origen": "Int64", "saldo": "Int64"})


def replay_round_history(balances: DataFrame, catalog: DataFrame, countries: DataFrame,
                         building_lines: DataFrame, rounds: DataFrame,
                         passes: int = CONSUMPTION_PASSES) -> DataFrame:
    """Every change made by closing every round of every country, in order (``paso``),
    with the balance after it and the country's state and counter at that point."""
    pieces = _pieces(balances, catalog, countries, building_lines, rounds)
    return pieces.groupBy(*COUNTRY).applyInPandas(lambda pdf: _fold_country(pdf, passes), REPLAY_SCHEMA)
