"""Operators against small hand-built rows and brute-force versions."""

import random

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.scans import prefix_max_before
from ledgerlens.operators.tables import apply_defaults, keyed_delete, keyed_update
from ledgerlens.plans.production import reward_items
from ledgerlens.sources.schemas import BALANCES


def serial_cap(opening, changes, cap):
    bal, out = opening, []
    for c in changes:
        bal = bal + c
        if cap is not None and bal > cap:
            bal = cap
        out.append(bal)
    return out


def test_prefix_max_before_matches_brute_force(spark):
    random.seed(7)
    rows = [("big" if i % 3 else f"g{i % 5}", i * 3 + random.randint(0, 2), random.randint(0, 40))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, v int")
    got = {r["id"]: r["pm"] for r in prefix_max_before(df, ["g"], "id", "v", "pm", chunk=16).collect()}
    for g, i, _ in rows:
        earlier = [v for g2, i2, v in rows if g2 == g and i2 < i]
        assert got[i] == (max(earlier) if earlier else None)


def test_reward_items_parsing(spark):
    # Reward texts made up for the test, including malformed pieces.
    df = spark.createDataFrame([(1, " 3 : 3300,6:500"), (2, "7"), (3, "1:2.5,1:x,,9:-1.5"), (4, "   "),
                                (5, "4:1:2")], "k long, recompensa string")
    got = sorted((r.k, r.posicion, r.id_recurso, r.cantidad, r.valido) for r in reward_items(df).collect())
    assert got == [(1, 1, 3, 3300, True), (1, 2, 6, 500, True),
                   (3, 1, 1, 3, True), (3, 2, 1, None, False), (3, 4, 9, -2, True),
                   (5, 1, 4, None, False)]


def test_table_changes(spark):
    people = spark.createDataFrame([("g", 1, 5), ("g", 2, 6)], "codigo_partida string, id_pais long, n long")
    upd = spark.createDataFrame([("g", 2, 10), ("g", 3, 1)], "codigo_partida string, id_pais long, inc long")
    out = keyed_update(people, upd, ["codigo_partida", "id_pais"], {"n": F.col("n") + F.col("inc")})
    assert sorted(tuple(r) for r in out.collect()) == [("g", 1, 5), ("g", 2, 16)]
    gone = keyed_delete(people, upd, ["codigo_partida", "id_pais"])
    assert [tuple(r) for r in gone.collect()] == [("g", 1, 5)]
    partial = spark.createDataFrame([(1, "g", None)], "id_recurso long, codigo_partida string, cantidad long")
    shaped = apply_defaults(partial.drop("cantidad").withColumn("id_pais", F.lit(None).cast("long")), BALANCES,
                            {"cantidad": 0})
    assert [tuple(r) for r in shaped.collect()] == [(1, None, "g", 0)]
