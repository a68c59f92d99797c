"""Parallel settlement equals deciding requests one at a time in arrival order."""

from collections import Counter

import pytest

from serial_model import World
from ledgerlens import jobs
from ledgerlens.plans import requests as R
from ledgerlens.sources import Tables


def _spark_decisions(df):
    return {r["seq"]: r["error_code"] for r in df.select("seq", "error_code").collect()}


def _spark_balances(df):
    return {(r["codigo_partida"], r["id_pais"], r["id_recurso"]): r["cantidad"] for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


@pytest.mark.parametrize("kind,run", [
    ("construccion", R.settle_build_requests),
    ("trueque", R.settle_barter_requests),
    ("logro", R.settle_award_requests),
])
def test_single_kind_matches_serial(spark, folder, kind, run):
    world = World(folder)
    expected = world.settle({kind})
    out = run(jobs._ledgers(Tables(spark, folder)))
    assert _spark_decisions(out[0]) == expected
    assert _spark_balances(out[1]) == world.bal


def test_all_kinds_match_serial(spark, folder):
    world = World(folder)
    expected = world.settle({"construccion", "trueque", "logro"})
    done = R.settle_requests(jobs._ledgers(Tables(spark, folder)))
    assert _spark_decisions(done.decisions) == expected
    assert _spark_balances(done.balances) == world.bal
    accepted = world.requests[[expected[s] is None for s in world.requests.seq]]
    count = accepted.tipo_solicitud.value_counts()
    assert [x.count() for x in (done.buildings, done.achievements, done.trades)] == [
        count.get(kind, 0) for kind in ("construccion", "logro", "trueque")]
    flows = Counter()
    for r in accepted[accepted.tipo_solicitud == "trueque"].itertuples():
        for sender, receiver, resource, units in ((r.id_pais_origen, r.id_pais_destino, r.recurso_origen, r.cantidad_origen),
                                                  (r.id_pais_destino, r.id_pais_origen, r.recurso_destino, r.cantidad_destino)):
            flows[r.codigo_partida, int(sender), int(receiver), int(resource), "trueques"] += 1
            flows[r.codigo_partida, int(sender), int(receiver), int(resource), "unidades"] += int(units)
    found = {(*r[:4], name): r[name] for r in R.trade_flows(done.legs).collect() for name in ("trueques", "unidades")}
    assert found == dict(flows)
