"""Declared schemas of the stored tables.

Column names and enum values are the game's own (Spanish); ``codigo_partida`` is the
game (tenant) code. Every schema is declared, never inferred, so a change in the
files fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B = StringType(), LongType(), IntegerType(), BooleanType()
NTZ, TS = TimestampNTZType(), TimestampType()

RESOURCE_CATALOG = _struct(
    ("id_recurso", L), ("codigo_partida", S), ("nombre", S), ("tipo_recurso", S),
    ("limite_produccion", L), ("produccion_base", L))

ROUNDS = _struct(
    ("id_ronda", L), ("codigo_partida", S), ("numero", I), ("fecha_inicio", NTZ),
    ("fecha_fin", NTZ))

COUNTRIES = _struct(
    ("id_pais", L), ("codigo_partida", S), ("contador_rondas_deuda", I), ("estado", S),
    ("nombre_oficial", S), ("capital", S), ("superficie_km2", L),
    ("manzanas_ciudad", DecimalType(20, 4)))

BALANCES = _struct(
    ("id_recurso", L), ("id_pais", L), ("codigo_partida", S), ("cantidad", L))

MEMBERSHIPS = _struct(
    ("alias", S), ("codigo_partida", S), ("orden_turno", I), ("fecha_union", NTZ),
    ("id_pais", L))

ACHIEVEMENTS = _struct(
    ("id_logro", L), ("id_pais", L), ("codigo_partida", S), ("nombre", S),
    ("descripcion", S), ("recompensa", S), ("fecha_logro_completado", NTZ))

BUILDING_LINES = _struct(
    ("id_construccion", L), ("codigo_partida", S), ("id_pais", L),
    ("id_construccion_tipo", L), ("categoria", S), ("tipo_linea", S), ("id_recurso", L),
    ("cantidad", L))

TRANSPORTS = _struct(
    ("id_medio_transporte", L), ("tipo", S), ("capacidad_carga_maxima", L))

GAME_REQUESTS = _struct(
    ("seq", L), ("codigo_partida", S), ("tipo_solicitud", S), ("fecha_solicitud", NTZ),
    ("id_pais", L), ("id_construccion_tipo", L), ("id_pais_origen", L),
    ("id_pais_destino", L), ("id_medio_transporte", L), ("id_pais_responsable", L),
    ("recurso_origen", L), ("cantidad_origen", L), ("recurso_destino", L),
    ("cantidad_destino", L), ("id_logro", L), ("nombre", S), ("descripcion", S),
    ("recompensa", S))

RESOURCE_LEDGER = _struct(
    ("id_consumo_registro", L), ("id_recurso", L), ("id_pais", L), ("codigo_partida", S),
    ("id_ronda", L), ("unidades_consumidas", L), ("unidades_producidas", L),
    ("deuda_generada", L), ("produccion_suspendida", S), ("produccion_disminuida", S),
    ("observacion", S), ("tipo_registro", S), ("id_origen", L))

GAMES = _struct(("codigo_partida", S), ("fecha_creacion", NTZ), ("turno_actual", I), ("nombre", S))

# Deliveries as text: registrations with one field per column, and messages as JSON documents.
USER_ROWS = _struct(
    ("linea", L), ("alias", S), ("nombre", S), ("correo_electronico", S), ("fecha_registro", S), ("nacionalidad", S),
    ("telefono", S), ("genero", S), ("rol", S))

MESSAGE_EXPORT = _struct(("linea", L), ("documento", S))

# Tables that only settlements and rounds write.
REQUEST_DECISIONS = _struct(
    ("seq", L), ("codigo_partida", S), ("id_pais", L), ("tipo_solicitud", S), ("status", S), ("error_code", S))

TRADES = _struct(
    ("id_comercio", L), ("codigo_partida", S), ("tipo_comercio", S), ("id_pais_origen", L), ("id_pais_destino", L),
    ("id_medio_transporte", L), ("id_pais_responsable", L), ("fecha", NTZ))

TRADE_LEGS = _struct(
    ("id_comercio", L), ("codigo_partida", S), ("id_recurso", L), ("id_pais", L), ("tipo", S), ("cantidad", L))

PLAYED_ROUNDS = _struct(
    ("codigo_partida", S), ("numero", I), ("aceptadas", L), ("rechazadas", L), ("saldo_total", L), ("deuda", L),
    ("activos", L), ("numero_nuevo", I))

TRADE_ITEM = _struct(
    ("id_recurso", L), ("nombre", S), ("cantidad", L), ("valor_estimado", L),
    ("transporte", S))

MESSAGE_SCHEMA = _struct(
    ("_id", S), ("chat_id", S), ("timestamp", TS), ("tipo_mensaje", S),
    ("remitente_alias", S), ("destinatario_alias", S),
    ("contenido", _struct(
        ("tipo", S), ("texto", S), ("texto_original_hash", S), ("emojis", ArrayType(S)),
        ("propuesta_comercio", _struct(
            ("recursos_ofrecidos", ArrayType(TRADE_ITEM)),
            ("recursos_solicitados", ArrayType(TRADE_ITEM)),
            ("medio_transporte", S), ("validez_turnos", L))),
        ("accion_juego", _struct(
            ("tipo_accion", S), ("nombre_construccion", S), ("detalle_extra", S),
            ("costo_total", L))),
        ("estrategia_compartida", _struct(
            ("objetivos_finales", ArrayType(S)), ("turnos", L), ("observaciones", S))))),
    ("interacciones", _struct(
        ("likes_usuarios", ArrayType(S)),
        ("denuncias", ArrayType(_struct(("por_alias", S), ("motivo", S), ("timestamp", TS)))))),
    ("estado", S),
    ("moderacion", _struct(
        ("fecha_moderacion", TS), ("moderador_alias", S), ("razon", S), ("accion_tomada", S),
        ("sancion_aplicada", _struct(("tipo", S), ("duracion_silencio", L))))))

CHAT_SCHEMA = _struct(
    ("_id", S), ("fecha_creacion", TS), ("version_esquema", S),
    ("fecha_ultima_actualizacion", TS),
    ("configuracion", _struct(
        ("permitir_mensajes_privados", B), ("moderacion_activa", B),
        ("max_caracteres_mensaje", L), ("emojis_permitidos", B))),
    ("participantes", ArrayType(_struct(
        ("alias", S), ("fecha_union", TS), ("activo", B), ("denuncias_recibidas", L),
        ("mensajes_enviados", L)))),
    ("estadisticas", _struct(
        ("total_mensajes", L), ("total_mensajes_publicos", L), ("total_mensajes_privados", L),
        ("total_likes", L), ("total_denuncias", L), ("ultimo_mensaje", TS))))

# Stored table name -> declared schema.
TABLE_SCHEMAS: dict[str, StructType] = {
    "resource_catalog": RESOURCE_CATALOG,
    "rounds": ROUNDS,
    "countries": COUNTRIES,
    "balances": BALANCES,
    "memberships": MEMBERSHIPS,
    "achievements": ACHIEVEMENTS,
    "building_lines": BUILDING_LINES,
    "transports": TRANSPORTS,
    "game_requests": GAME_REQUESTS,
    "resource_ledger": RESOURCE_LEDGER,
    "messages": MESSAGE_SCHEMA,
    "chats": CHAT_SCHEMA,
    "games": GAMES,
    "user_rows": USER_ROWS,
    "message_export": MESSAGE_EXPORT,
    "request_decisions": REQUEST_DECISIONS,
    "trades": TRADES,
    "trade_legs": TRADE_LEGS,
    "played_rounds": PLAYED_ROUNDS,
}
# Those that a folder of delivered tables has.
STORED_TABLES = [name for name in TABLE_SCHEMAS if name not in ("request_decisions", "trades", "trade_legs", "played_rounds")]

# Key columns of each table; rows sharing a key are exact copies in clean data.
TABLE_KEYS: dict[str, list[str]] = {
    "resource_catalog": ["id_recurso", "codigo_partida"],
    "rounds": ["id_ronda", "codigo_partida"],
    "countries": ["id_pais", "codigo_partida"],
    "balances": ["id_recurso", "id_pais", "codigo_partida"],
    "memberships": ["alias", "codigo_partida"],
    "achievements": ["id_logro", "id_pais", "codigo_partida"],
    "transports": ["id_medio_transporte"],
    "resource_ledger": ["id_consumo_registro"],
    "game_requests": ["seq"],
    "games": ["codigo_partida"],
    "messages": ["_id"],
    "chats": ["_id"],
}
