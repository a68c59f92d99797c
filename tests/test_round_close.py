"""The phase-by-phase Spark close and the per-country replay fold are written
independently; over a history of one round per game they must agree."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import rounds as R
from ledgerlens.plans.ledger import latest_rounds
from ledgerlens.plans.replay import replay_round_history
from ledgerlens.sources import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, sf001, odd_dir):
    return Tables(spark, sf001 if request.param == "sf0.01" else odd_dir)


def test_close_round_stock_agrees_with_replay_of_the_latest_round(spark, tables):
    t = tables
    last = latest_rounds(t.rounds()).select("id_ronda")
    one_round = t.rounds().join(last, "id_ronda", "left_semi")
    # No earlier settlements: debt carried from ten rounds back is 0 in both.
    ledger = t.ledger().filter(~F.col("tipo_registro").isin("consumo", "consumo_pbn"))
    stock, entries, countries = R.close_round_stock(
        t.balances(), t.catalog(), t.countries(), t.building_lines(), one_round, ledger)
    replay = replay_round_history(t.balances(), t.catalog(), t.countries(), t.building_lines(), one_round)

    closed = {(r.codigo_partida, r.id_pais, r.id_recurso): r.cantidad for r in stock.collect()}
    final = {}
    for r in replay.filter(F.col("id_recurso").isNotNull()).orderBy("paso").collect():
        final[(r.codigo_partida, r.id_pais, r.id_recurso)] = r.saldo
    for key, value in final.items():
        assert closed[key] == value, key

    spark_logged = sorted((r.codigo_partida, r.id_pais, r.id_recurso, r.tipo_registro, r.unidades_consumidas,
                           r.deuda_generada) for r in entries.filter(
        F.col("tipo_registro").isin("consumo", "consumo_pbn")).collect())
    replay_logged = sorted((r.codigo_partida, r.id_pais, r.id_recurso, r.tipo_registro, r.unidades_consumidas,
                            r.deuda_generada) for r in replay.filter(
        F.col("tipo_registro").isin("consumo", "consumo_pbn")).collect())
    assert spark_logged == replay_logged

    states = {(r.codigo_partida, r.id_pais): (r.estado, r.contador_rondas_deuda) for r in countries.collect()}
    last_state = {}
    for r in replay.orderBy("paso").collect():
        last_state[(r.codigo_partida, r.id_pais)] = (r.estado, r.contador)
    for key, value in last_state.items():
        assert states[key] == value, key
