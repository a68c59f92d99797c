-- Per chat, fan and author: number of the author's messages the fan liked.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE remitente_alias IS NOT NULL),
l AS (SELECT DISTINCT _id, chat_id, remitente_alias AS autor, unnest(interacciones.likes_usuarios) AS fan FROM m)
SELECT chat_id, fan, autor, count(*) AS mensajes FROM l WHERE fan IS NOT NULL GROUP BY ALL
