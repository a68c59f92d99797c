-- Uses of each emoji per chat, and the messages using it.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages),
e AS (SELECT _id, chat_id, unnest(contenido.emojis) AS emoji FROM m)
SELECT chat_id, emoji, count(*) AS usos, count(DISTINCT _id) AS mensajes
FROM e WHERE emoji IS NOT NULL GROUP BY ALL
