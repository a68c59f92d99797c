"""Playing turns: each goes on from the state of the last, and a run counts whole or not at all."""

import pytest
from pyspark.sql import functions as F

from serial_model import World
from ledgerlens import jobs
from ledgerlens.plans import rounds as R
from ledgerlens.sources import Tables
from ledgerlens.sources.state import Version, versions, write_version


@pytest.fixture(scope="module")
def folder(sf001):
    return sf001.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def state(spark, folder, tmp_path_factory):
    """Two turns, with the result of each. One request, made up for the test, arrives in between."""
    out, later = str(tmp_path_factory.mktemp("state")), str(tmp_path_factory.mktemp("later"))
    new = Tables(spark, folder).requests().limit(1).withColumn("seq", F.lit(10**9).cast("long"))
    new.write.parquet(f"{later}/game_requests.parquet")
    return out, [{r.codigo_partida: r for r in jobs.play_round(spark, source, out, key).collect()}
                 for source, key in ((folder, "mon"), (later, "tue"))]


def test_first_turn_equals_its_three_steps_in_a_row(spark, folder, state):
    world = World(folder)
    decided = world.settle({"construccion", "trueque", "logro"})
    games = dict(zip(world.requests.seq, world.requests.codigo_partida))
    t = Tables(spark, folder)
    settled = spark.createDataFrame([(*k, v) for k, v in world.bal.items()],
                                    "codigo_partida string, id_pais long, id_recurso long, cantidad long")
    stock, entries, countries = R.close_round_stock(settled, t.catalog(), t.countries(), t.building_lines(), t.rounds(), t.ledger())
    total = {r[0]: r[1] for r in stock.groupBy("codigo_partida").agg(F.sum("cantidad")).collect()}
    debt = {r[0]: r[1] for r in entries.groupBy("codigo_partida").agg(F.sum("deuda_generada")).collect()}
    active = {r[0]: r[1] for r in countries.where("estado = 'ACTIVO'").groupBy("codigo_partida").count().collect()}
    opened = {r.codigo_partida: r.numero for r in R.open_next_round(t.rounds()).collect()}
    closed = {r.codigo_partida: r.numero for r in t.rounds().orderBy("id_ronda").collect()}
    played = state[1][0]
    assert set(played) == set(opened)
    for game, r in played.items():
        codes = [code for seq, code in decided.items() if games[seq] == game]
        assert tuple(r)[1:] == (closed[game], codes.count(None), len(codes) - codes.count(None), total.get(game, 0),
                                debt.get(game, 0), active.get(game, 0), opened[game])


def test_second_turn_goes_on_from_the_first(spark, folder, state):
    out, (first, second) = state
    assert {g: r.numero for g, r in second.items()} == {g: r.numero_nuevo for g, r in first.items()}
    assert sum(r.aceptadas + r.rechazadas for r in second.values()) == 1
    t, before = Tables(spark, out), Tables(spark, folder)
    assert t.version.number == 2
    assert t.raw("request_decisions").count() == before.requests().count() + 1 and t.requests().isEmpty()
    for name, key in (("resource_ledger", "id_consumo_registro"), ("rounds", "id_ronda")):
        added = t.distinct(name).join(before.raw(name), key, "left_anti")
        assert not added.isEmpty() and added.groupBy(key).count().where("count > 1").isEmpty()
    turns = {r.codigo_partida: r.turno_actual for r in t.raw("games").collect()}
    assert all(turns[g] == r.numero for g, r in second.items() if g in turns)
    assert jobs.round_resource_summary(spark, out).count() > jobs.round_resource_summary(spark, folder).count()


def test_a_repeated_run_changes_nothing(spark, folder, state):
    out, (first, _) = state
    again = {r.codigo_partida: r for r in jobs.play_round(spark, folder, out, "mon").collect()}
    assert again == first and len(versions(spark, out)) == 2


def test_a_broken_run_leaves_the_state_as_it_was(spark, tmp_path):
    good, bad = spark.range(3), spark.range(3).select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
    first = write_version(spark, str(tmp_path), Version(0, None, {"b": ["kept"]}), "mon", {"a": good}, {})
    with pytest.raises(Exception, match="lost"):
        write_version(spark, str(tmp_path), first, "tue", {"a": good}, {"b": bad})
    assert versions(spark, str(tmp_path)) == [first]
    second = write_version(spark, str(tmp_path), first, "tue", {"a": good}, {"b": good})
    assert versions(spark, str(tmp_path)) == [first, second]
    assert second.tables["b"][0] == "kept" and len(second.tables["b"]) == 2 and len(second.tables["a"]) == 1
