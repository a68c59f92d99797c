"""Jobs that change tables: a second run over the same output folder keeps what the first did."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs


def _state(spark, out):
    ledger = spark.read.parquet(f"{out}/resource_ledger_new")
    return (ledger.count(), ledger.select("id_consumo_registro").distinct().count(),
            spark.read.parquet(f"{out}/balances").agg(F.sum("cantidad")).first()[0])


@pytest.fixture(scope="module")
def ungranted(spark, sf001, tmp_path_factory):
    """The stored tables as they are when every game's tenth round awaits its grant."""
    folder, t = str(tmp_path_factory.mktemp("ungranted")), jobs.Tables(spark, sf001)
    for name, rows in {"balances": t.balances(), "resource_catalog": t.catalog(), "building_lines": t.building_lines(),
                       "rounds": t.rounds().where("numero <= 10"),
                       "resource_ledger": t.ledger().where("tipo_registro = 'consumo'")}.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.building_production_run, jobs.periodic_grant_run])
def test_credits_survive_a_second_run(spark, ungranted, tmp_path, job):
    rows = job(spark, ungranted, str(tmp_path)).count()
    first = _state(spark, tmp_path)
    assert rows and first[0] == first[1] == rows
    assert first[2] > jobs.Tables(spark, ungranted).balances().agg(F.sum("cantidad")).first()[0]
    job(spark, ungranted, str(tmp_path))
    assert _state(spark, tmp_path) == first


def test_debts_are_logged_once(spark, sf001, tmp_path):
    for _ in range(2):
        rows = jobs.pbn_shortfall_run(spark, sf001, str(tmp_path)).count()
        logged = spark.read.parquet(f"{tmp_path}/resource_ledger_new")
        assert 0 < logged.count() <= rows
        assert logged.agg(F.sum("unidades_consumidas")).first()[0] == 0
        assert logged.groupBy("codigo_partida", "id_pais", "id_recurso", "id_ronda").count().where("count > 1").isEmpty()


def test_each_run_opens_new_rounds(spark, sf001, tmp_path):
    for _ in range(2):
        jobs.open_next_round(spark, sf001, str(tmp_path))
    opened = spark.read.parquet(f"{tmp_path}/rounds_new")
    assert opened.count() == opened.select("id_ronda").distinct().count()
    assert opened.groupBy("codigo_partida", "numero").count().where("count > 1").isEmpty()


def test_audit_close_unseats_countries_on_a_long_streak(spark, sf001, tmp_path):
    folder = f"{os.path.dirname(sf001)}/sf0.001"
    entries = jobs.close_round_audit(spark, folder, str(tmp_path))
    removed = entries.where("tipo_registro = 'eliminacion'").select("codigo_partida", "id_pais")
    assert not removed.isEmpty()
    assert spark.read.parquet(f"{tmp_path}/memberships").join(removed, ["codigo_partida", "id_pais"]).isEmpty()
