"""Steps over the longest tables take no more memory or shuffles as these grow."""
from ledgerlens.plans import ledger as L
from ledgerlens.plans import rounds as R

ENTRY = ("id_consumo_registro long, codigo_partida string, id_pais long, id_recurso long, id_ronda long, tipo_registro string, "
         "id_origen long, unidades_consumidas long, unidades_producidas long, deuda_generada long")


def _entries(spark):
    """Made-up entries of one account, each stored twice."""
    rows = [(1, "g", 1, 1, 1, "consumo", 1, 5, 0, 7), (2, "g", 1, 1, 1, "consumo", 2, 6, 0, 3), (3, "g", 1, 1, 1, "pbn", None, 0, 9, 0),
            (4, "g", 1, 1, 2, None, None, None, 0, 1), (5, "g", 1, None, 2, "consumo", 1, 8, 0, 2)]
    return spark.createDataFrame(rows * 2, ENTRY)


def test_ledger_in_brief_keeps_sums_debts_and_named_kinds(spark):
    brief = L.round_totals(_entries(spark), "pbn").select(
        "id_consumo_registro", "id_recurso", "id_ronda", "tipo_registro", "unidades_consumidas", "deuda_generada")
    assert sorted(tuple(r) for r in brief.collect()) == [
        (1, 1, 1, None, 11, 7), (3, 1, 1, "pbn", 0, 0), (4, 1, 2, None, None, 1), (5, None, 2, None, 8, 2)]


def test_audit_close_shuffles_the_ledger_once(spark):
    """What the close returns reads stored results; of the ledger it only needs the highest id."""
    table = lambda schema, *rows: spark.createDataFrame(list(rows), schema)
    stock, entries, _, _ = R.close_round_audit(
        table("codigo_partida string, id_pais long, id_recurso long, cantidad long", ("g", 1, 1, 50)),
        table("codigo_partida string, id_recurso long, nombre string, tipo_recurso string, limite_produccion long",
              ("g", 1, "Oro", "pbn", 100_000)),
        table("codigo_partida string, id_pais long, estado string", ("g", 1, "ACTIVO")),
        table("codigo_partida string, id_pais long, id_construccion long, id_construccion_tipo long, categoria string, "
              "tipo_linea string, id_recurso long, cantidad long", ("g", 1, 1, 1, "produccion", "produccion", 1, 4)),
        table("codigo_partida string, id_ronda long, numero int, fecha_fin timestamp_ntz", ("g", 1, 9, None), ("g", 2, 10, None)),
        _entries(spark), table("codigo_partida string, id_pais long, alias string", ("g", 1, "ana")))
    for result in (stock, entries):
        plan = result._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
        assert "LogicalRDD" not in plan and "parquet" in plan
    found = sorted((r.id_consumo_registro > 5, r.tipo_registro, r.unidades_producidas, r.deuda_generada) for r in entries.collect())
    assert found == [(True, "consumo_pbn", 0, 2984), (True, "deuda_sin_cuenta", 0, 4500), (True, "deuda_sin_cuenta", 0, 7500),
                     (True, "pbn", 10_000, 0), (True, "produccion_construccion", 4, 0)]
    assert stock.first().cantidad == 10_054
    numbered = entries.where("tipo_registro = 'deuda_sin_cuenta'").orderBy("id_consumo_registro")
    assert [r.deuda_generada for r in numbered.collect()] == [4500, 7500]
