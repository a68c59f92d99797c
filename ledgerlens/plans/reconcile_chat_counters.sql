-- Stored chat counters beside the counts computed from messages.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages),
r AS (SELECT chat_id, count(*) AS n,
             count(*) FILTER (WHERE tipo_mensaje = 'publico') AS pub,
             count(*) FILTER (WHERE tipo_mensaje = 'privado') AS priv,
             sum(coalesce(len(interacciones.likes_usuarios), 0)) AS likes,
             sum(coalesce(len(interacciones.denuncias), 0)) AS den,
             max("timestamp") AS ultimo
      FROM m GROUP BY chat_id)
SELECT c._id AS chat_id,
       c.estadisticas.total_mensajes AS guardado_total, coalesce(r.n, 0) AS real_total,
       c.estadisticas.total_mensajes_publicos AS guardado_publicos, coalesce(r.pub, 0) AS real_publicos,
       c.estadisticas.total_mensajes_privados AS guardado_privados, coalesce(r.priv, 0) AS real_privados,
       c.estadisticas.total_likes AS guardado_likes, coalesce(r.likes, 0)::BIGINT AS real_likes,
       c.estadisticas.total_denuncias AS guardado_denuncias, coalesce(r.den, 0)::BIGINT AS real_denuncias,
       r.ultimo AS ultimo_real
FROM chats c LEFT JOIN r ON r.chat_id = c._id
