-- Moderated and deleted messages with their moderation record.
SELECT DISTINCT ON (_id) _id, chat_id, estado, remitente_alias,
       moderacion.moderador_alias AS moderador_alias, moderacion.razon AS razon,
       moderacion.accion_tomada AS accion_tomada,
       moderacion.sancion_aplicada.tipo AS sancion_tipo,
       moderacion.sancion_aplicada.duracion_silencio AS duracion_silencio
FROM messages WHERE estado IN ('moderado', 'eliminado')
