-- Private messages sent or received, in the league chat, by that chat's busiest sender.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE chat_id = 'PARTIDA_LIGA_ABIERTA'),
top AS (SELECT remitente_alias AS who FROM m WHERE remitente_alias IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT "timestamp" AS fecha, remitente_alias AS remitente, destinatario_alias AS destinatario,
       contenido.texto AS mensaje,
       coalesce(len(interacciones.likes_usuarios), 0)::INTEGER AS total_likes, _id
FROM m, top
WHERE tipo_mensaje = 'privado' AND (remitente_alias = who OR destinatario_alias = who)
