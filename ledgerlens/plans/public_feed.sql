-- Public messages of the busiest league chat, oldest first, with like and report counts.
SELECT DISTINCT ON (_id) "timestamp" AS fecha, remitente_alias AS remitente,
       contenido.texto AS mensaje,
       coalesce(len(interacciones.likes_usuarios), 0)::INTEGER AS total_likes,
       coalesce(len(interacciones.denuncias), 0)::INTEGER AS total_denuncias, _id
FROM messages
WHERE chat_id = 'PARTIDA_LIGA_ABIERTA' AND tipo_mensaje = 'publico'
ORDER BY _id
