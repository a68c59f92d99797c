"""Registrations and exported messages against plain loops. Names, addresses and messages in
the tests are made up, damaged texts are so on purpose."""

import datetime as dt
import json
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.admission import admit_in_order
from ledgerlens.plans import ingest


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def _is_date(text):
    try:
        return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)) and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def _admit(rows):
    taken, admitted = set(), []
    for r in sorted(rows, key=lambda r: r["linea"]):
        r = {k: None if v is None or v != v else v for k, v in r.items()}
        limits = {"alias": 50, "telefono": 50, "genero": 50, "nombre": 100, "correo_electronico": 100, "nacionalidad": 100}
        if (not all(r[c] for c in ("alias", "nombre", "correo_electronico", "nacionalidad"))
                or any(len(r[c] or "") > n for c, n in limits.items())
                or r["fecha_registro"] and not _is_date(r["fecha_registro"])
                or taken & {("a", r["alias"]), ("m", r["correo_electronico"])}):
            continue
        taken |= {("a", r["alias"]), ("m", r["correo_electronico"])}
        day = r["fecha_registro"] or "2027-01-01"
        admitted.append({**r, "fecha_registro": dt.datetime.fromisoformat(day)})
    return {r["linea"]: r for r in admitted}


def test_users_equal_a_loop_over_the_lines(spark, folder, tmp_path):
    rows = pd.read_parquet(f"{folder}/user_rows.parquet").to_dict("records")
    found = {r.linea: r.asDict() for r in jobs.ingest_users(spark, folder, str(tmp_path)).collect()}
    assert found == _admit(rows)
    refused = spark.read.parquet(f"{tmp_path}/quarantine")
    assert refused.count() + len(found) == len(rows) and refused.where("motivo is null").isEmpty()
    players, admins = (spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("players", "administrators"))
    assert (players, admins) == tuple(sum(r["rol"] == role for r in found.values()) for role in ("jugador", "administrador"))


def test_chains_of_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, f"a{rng.randrange(60)}", f"m{rng.randrange(60)}") for i in range(200)]
    rows += [(1000 + i, f"chain{(i + 1) // 2}", f"link{i // 2}") for i in range(9)] + [(2000 + i, "one alias", f"own{i}") for i in range(50)]
    taken, expected = set(), []
    for i, a, m in rows:
        if not taken & {a, m}:
            taken |= {a, m}
            expected.append(i)
    admitted, refused = admit_in_order(spark.createDataFrame(rows, "n long, a string, m string"), "n", ["a", "m"])
    assert sorted(r.n for r in admitted.collect()) == expected
    assert refused.count() == len(rows) - len(expected)


def test_dates_and_sizes(spark):
    good = {"linea": 0, "alias": "a", "nombre": "n", "correo_electronico": "m", "fecha_registro": None, "nacionalidad": "x",
            "telefono": None, "genero": None, "rol": "jugador"}
    changes = [{"fecha_registro": d} for d in ("2025-02-29", "2024-02-29", "2024-2-9", "01/02/2024", " 2024-01-01", "2024-01-01\n", "", "2024-13-01")]
    changes += [{"nombre": "é" * 100}, {"nombre": "é" * 101}, {"telefono": "1" * 51}, {"nacionalidad": ""}, {"correo_electronico": None}]
    rows = [{**good, "linea": i, "alias": f"a{i}", "correo_electronico": f"m{i}", **c} for i, c in enumerate(changes)]
    data = spark.createDataFrame([tuple(r.values()) for r in rows], jobs.TABLE_SCHEMAS["user_rows"])
    admitted, _ = ingest.admitted_users(data, F.lit("2027-01-01 00:00:00"))
    assert {r.linea: r.asDict() for r in admitted.collect()} == _admit(rows)


def _documents(rows):
    latest = {}
    for line, text in sorted(rows):
        try:
            doc = json.loads(text)
            if isinstance(doc["_id"]["$oid"], str) and isinstance(doc["chat_id"], str):
                latest[doc["_id"]["$oid"]] = doc
        except (TypeError, ValueError, KeyError):
            pass
    return latest


def test_exported_messages_equal_a_plain_parser(spark, folder, tmp_path):
    rows = pd.read_parquet(f"{folder}/message_export.parquet").itertuples(index=False, name=None)
    expected = _documents(rows)
    found = {r["_id"]: r for r in jobs.ingest_message_export(spark, folder, str(tmp_path)).collect()}
    assert set(found) == set(expected)
    full = {r["_id"]: r.asDict(True) for r in spark.read.parquet(f"{tmp_path}/messages").collect()}
    size = lambda part, name: len((part or {}).get(name) or [])
    for i, doc in expected.items():
        r, content, reactions = found[i], doc.get("contenido") or {}, doc.get("interacciones")
        time = (doc.get("timestamp") or {}).get("$date")
        assert r["timestamp"] == (time and dt.datetime.fromisoformat(time).astimezone(dt.timezone.utc).replace(tzinfo=None))
        assert [r[c] for c in ("chat_id", "tipo_mensaje", "remitente_alias", "destinatario_alias", "estado")] == [
            doc.get(c) for c in ("chat_id", "tipo_mensaje", "remitente_alias", "destinatario_alias", "estado")]
        assert (r.contenido_tipo, r.mensaje) == (content.get("tipo"), content.get("texto"))
        assert (r.total_likes, r.total_denuncias) == (size(reactions, "likes_usuarios"), size(reactions, "denuncias"))
        for told, kept in zip((reactions or {}).get("denuncias") or [], (full[i]["interacciones"] or {}).get("denuncias") or []):
            assert (told.get("timestamp") is None) == (kept["timestamp"] is None)


def test_only_whole_objects_are_readable(spark):
    good = '{"_id":{"$oid":"x"},"chat_id":"c","timestamp":{"$date":"%s"}}'
    texts = [good % "2026-01-01T00:00:00Z", good % "no time", " " + good % "" + "\n", good % "" + " more", good % "" + "," + good % "",
             (good % "")[:-1], "[" + good % "" + "]", '{"_id":"x","chat_id":"c"}', '{"_id":{"$oid":1},"chat_id":"c"}',
             '{"_id":{"$oid":"x"},"chat_id":null}', '{"_id":{"$oid":"x"}}', "", "null", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "linea long, documento string")
    found, rest = ingest.exported_messages(rows)
    assert [(r["_id"], r.timestamp) for r in found.collect()] == [("x", None)]
    assert sorted(r.linea for r in rest.collect()) == list(range(3, len(texts)))
