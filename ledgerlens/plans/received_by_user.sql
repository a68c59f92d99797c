-- Messages addressed to the alias that received the most messages.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages),
top AS (SELECT destinatario_alias AS who FROM m WHERE destinatario_alias IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT _id, chat_id, "timestamp", remitente_alias, tipo_mensaje, estado
FROM m, top WHERE destinatario_alias = who
