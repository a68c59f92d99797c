-- Messages against their chat's settings, and those sent during a silence of their sender.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages),
rules AS (
  SELECT m._id, m.chat_id, m.remitente_alias, m.timestamp,
         m.tipo_mensaje = 'privado' AND NOT c.configuracion.permitir_mensajes_privados AS privado,
         length(m.contenido.texto) > c.configuracion.max_caracteres_mensaje AS largo,
         len(m.contenido.emojis) > 0 AND NOT c.configuracion.emojis_permitidos AS emojis
  FROM m JOIN chats c ON m.chat_id = c._id),
silences AS (
  SELECT chat_id, remitente_alias, moderacion.fecha_moderacion AS desde,
         moderacion.fecha_moderacion + to_minutes(moderacion.sancion_aplicada.duracion_silencio) AS hasta
  FROM m)
SELECT _id, 'privado_no_permitido' AS regla, chat_id, remitente_alias, timestamp FROM rules WHERE privado
UNION ALL SELECT _id, 'demasiado_largo', chat_id, remitente_alias, timestamp FROM rules WHERE largo
UNION ALL SELECT _id, 'emojis_no_permitidos', chat_id, remitente_alias, timestamp FROM rules WHERE emojis
UNION ALL SELECT _id, 'silenciado', chat_id, remitente_alias, timestamp FROM m
WHERE EXISTS (SELECT 1 FROM silences s WHERE s.chat_id = m.chat_id AND s.remitente_alias = m.remitente_alias
              AND s.desde <= m.timestamp AND m.timestamp < s.hasta)
