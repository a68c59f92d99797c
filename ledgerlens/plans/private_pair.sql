-- Private messages of the league chat's busiest (sender, recipient) pair.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages
           WHERE chat_id = 'PARTIDA_LIGA_ABIERTA' AND tipo_mensaje = 'privado'),
pair AS (SELECT remitente_alias AS s, destinatario_alias AS r FROM m
         WHERE remitente_alias IS NOT NULL AND destinatario_alias IS NOT NULL
         GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT _id, "timestamp", contenido.texto AS mensaje
FROM m, pair WHERE remitente_alias = s AND destinatario_alias = r
