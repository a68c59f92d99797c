-- Messages per chat and sender, with public and private counts.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE remitente_alias IS NOT NULL)
SELECT chat_id, remitente_alias, count(*) AS n_mensajes,
       count(*) FILTER (WHERE tipo_mensaje = 'publico') AS n_publicos,
       count(*) FILTER (WHERE tipo_mensaje = 'privado') AS n_privados
FROM m GROUP BY ALL
