-- Typed messages: one per _id with a time and a known kind, with like and report counts.
SELECT DISTINCT ON (_id) _id, chat_id, "timestamp", tipo_mensaje, remitente_alias, destinatario_alias, estado,
       contenido.tipo AS contenido_tipo,
       coalesce(len(interacciones.likes_usuarios), 0)::INTEGER AS total_likes,
       coalesce(len(interacciones.denuncias), 0)::INTEGER AS total_denuncias
FROM messages WHERE "timestamp" IS NOT NULL AND tipo_mensaje IN ('publico', 'privado')
