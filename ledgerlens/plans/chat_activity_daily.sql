-- Per chat and UTC day: messages, public, private, senders, likes and reports.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE "timestamp" IS NOT NULL)
SELECT chat_id, CAST(timezone('UTC', "timestamp") AS DATE) AS dia, count(*) AS mensajes,
       count(*) FILTER (WHERE tipo_mensaje = 'publico') AS publicos,
       count(*) FILTER (WHERE tipo_mensaje = 'privado') AS privados,
       count(DISTINCT remitente_alias) AS remitentes,
       sum(coalesce(len(interacciones.likes_usuarios), 0))::BIGINT AS likes,
       sum(coalesce(len(interacciones.denuncias), 0))::BIGINT AS denuncias
FROM m GROUP BY ALL
