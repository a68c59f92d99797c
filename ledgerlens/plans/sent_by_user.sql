-- Messages of the alias that sent the most messages overall.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages),
top AS (SELECT remitente_alias AS who FROM m WHERE remitente_alias IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT _id, chat_id, "timestamp", tipo_mensaje, destinatario_alias, estado
FROM m, top WHERE remitente_alias = who
