-- Per chat: distinct messages, public, private, likes, reports and latest time.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages)
SELECT chat_id, count(*) AS mensajes, count(*) FILTER (WHERE tipo_mensaje = 'publico') AS publicos,
       count(*) FILTER (WHERE tipo_mensaje = 'privado') AS privados,
       sum(coalesce(len(interacciones.likes_usuarios), 0))::BIGINT AS likes,
       sum(coalesce(len(interacciones.denuncias), 0))::BIGINT AS denuncias, max("timestamp") AS ultimo
FROM m GROUP BY chat_id
