"""Extended-JSON documents read into the typed schemas."""

import json

from ledgerlens.sources.documents import read_chats, read_messages


def test_messages_unwrap_ids_and_dates_at_every_depth(spark, tmp_path):
    # Documents made up for the test, in the exported layout with $oid and $date wrappers.
    docs = [
        {"_id": {"$oid": "65f000000000000000000001"}, "chat_id": "PARTIDA_X",
         "timestamp": {"$date": "2026-03-01T10:00:00Z"}, "tipo_mensaje": "publico", "remitente_alias": "ana",
         "contenido": {"tipo": "texto", "texto": "hola", "emojis": ["x"]},
         "interacciones": {"likes_usuarios": ["bo"],
                           "denuncias": [{"por_alias": "bo", "motivo": "spam",
                                          "timestamp": {"$date": "2026-03-01T11:30:00Z"}}]},
         "estado": "moderado",
         "moderacion": {"fecha_moderacion": {"$date": "2026-03-02T00:00:00Z"}, "moderador_alias": "mod",
                        "sancion_aplicada": {"tipo": "silencio", "duracion_silencio": 3}}},
        {"_id": {"$oid": "65f000000000000000000002"}, "chat_id": "PARTIDA_X", "tipo_mensaje": "privado"},
    ]
    path = tmp_path / "messages.json"
    path.write_text("\n".join(json.dumps(d) for d in docs))
    rows = {r["_id"]: r for r in read_messages(spark, str(path)).collect()}
    first = rows["65f000000000000000000001"]
    assert first["timestamp"].isoformat().startswith("2026-03-01T10:00")
    assert first["interacciones"]["denuncias"][0]["timestamp"].isoformat().startswith("2026-03-01T11:30")
    assert first["moderacion"]["sancion_aplicada"]["duracion_silencio"] == 3
    second = rows["65f000000000000000000002"]
    assert second["timestamp"] is None and second["contenido"] is None


def test_chats_array_of_documents(spark, tmp_path):
    # A chat document made up for the test, exported as one JSON array.
    doc = [{"_id": "PARTIDA_X", "fecha_creacion": {"$date": "2026-01-05T00:00:00Z"},
            "participantes": [{"alias": "ana", "activo": True, "fecha_union": {"$date": "2026-01-06T00:00:00Z"}},
                              {"alias": "bo", "activo": None}]}]
    path = tmp_path / "chats.json"
    path.write_text(json.dumps(doc))
    row = read_chats(spark, str(path), multiline=True).collect()[0]
    assert row["_id"] == "PARTIDA_X"
    assert [p["alias"] for p in row["participantes"]] == ["ana", "bo"]
    assert row["participantes"][0]["fecha_union"].isoformat().startswith("2026-01-06")
