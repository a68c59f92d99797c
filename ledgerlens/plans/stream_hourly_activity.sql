-- Messages and distinct senders per chat and UTC hour of the message time.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE "timestamp" IS NOT NULL)
SELECT chat_id, date_trunc('hour', "timestamp") AS hora, count(*) AS mensajes, count(DISTINCT remitente_alias) AS remitentes
FROM m GROUP BY ALL
