-- Chats with distinct and active participant counts and the stored message total.
SELECT _id, fecha_creacion, version_esquema,
       coalesce(len(list_distinct(list_filter([p.alias FOR p IN participantes], lambda a: a IS NOT NULL))), 0)::INTEGER AS participantes_distintos,
       coalesce(len(list_distinct(list_filter([p.alias FOR p IN participantes IF p.activo], lambda a: a IS NOT NULL))), 0)::INTEGER AS participantes_activos,
       estadisticas.total_mensajes AS total_mensajes_guardado
FROM chats
