"""Opening rounds and deleting games, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.plans import rounds as R
from ledgerlens.sources.schemas import BUILDING_LINES, ROUNDS


def _rounds(spark, rows):
    return spark.createDataFrame(rows, ROUNDS)


def test_open_next_round_numbers_and_ids(spark):
    t0 = dt.datetime(2026, 1, 1)
    rounds = _rounds(spark, [
        (10, "A", 1, t0, t0), (11, "A", 2, t0, None), (12, "A", 2, t0, t0),  # a number listed twice
        (30, "B", None, t0, None),                                             # only a null number
        (31, "C", 7, t0, t0), (35, "C", 9, t0, None),                          # a gap
    ])
    now = F.lit(dt.datetime(2026, 6, 1))
    out = {r.codigo_partida: r for r in R.open_next_round(rounds, now).collect()}
    assert {g: r.numero for g, r in out.items()} == {"A": 3, "B": 1, "C": 10}
    assert sorted(r.id_ronda for r in out.values()) == [36, 37, 38]
    assert all(r.fecha_fin is None and r.fecha_inicio == dt.datetime(2026, 6, 1) for r in out.values())


def _tables(spark, with_cost_line: bool):
    t0 = dt.datetime(2026, 1, 1)
    lines = [(1, "X", 1, 5, "urbano", None, None, None), (2, "Y", 1, 5, "urbano", None, None, None)]
    if with_cost_line:
        lines.append((1, "X", 1, 5, "urbano", "costo_inicial", 3, 10))
    tables = {
        "countries": spark.createDataFrame([(1, "X", 0, "ACTIVO"), (1, "Y", 0, "ACTIVO")],
                                           "id_pais long, codigo_partida string, contador_rondas_deuda int, estado string"),
        "resource_catalog": spark.createDataFrame([(3, "X"), (3, "Y")], "id_recurso long, codigo_partida string"),
        "rounds": _rounds(spark, [(1, "X", 1, t0, None), (2, "Y", 1, t0, None)]),
        "memberships": spark.createDataFrame([("ana", "X", 1), ("ana", "X", 1), ("bo", "Y", 1)],
                                             "alias string, codigo_partida string, id_pais long"),
        "achievements": spark.createDataFrame([(1, 1, "X")], "id_logro long, id_pais long, codigo_partida string"),
        "balances": spark.createDataFrame([(3, 1, "X", 5), (3, 1, "Y", 5)],
                                          "id_recurso long, id_pais long, codigo_partida string, cantidad long"),
        "resource_ledger": spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y")],
                                                 "id_consumo_registro long, codigo_partida string"),
        "building_lines": spark.createDataFrame(lines, BUILDING_LINES),
    }
    return tables


def test_cascade_counts_rows_and_blocks_on_cost_lines(spark):
    counts, blockers = R.cascade_plan(_tables(spark, with_cost_line=False), "X")
    got = {r.tabla: r.filas for r in counts.collect()}
    assert got == {"countries": 1, "resource_catalog": 1, "rounds": 1, "memberships": 2, "achievements": 1,
                   "balances": 1, "resource_ledger": 2, "building_lines": 1}
    assert blockers.isEmpty()
    _, blockers = R.cascade_plan(_tables(spark, with_cost_line=True), "X")
    assert not blockers.isEmpty()
