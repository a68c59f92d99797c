-- Streamed leaders: per chat, the alias with the most distinct messages; ties to the smallest alias.
WITH m AS (SELECT DISTINCT _id, chat_id, remitente_alias FROM messages
           WHERE remitente_alias IS NOT NULL),
c AS (SELECT chat_id, remitente_alias AS alias, count(*) AS mensajes_enviados
      FROM m GROUP BY ALL)
SELECT chat_id, alias, mensajes_enviados FROM c
QUALIFY row_number() OVER (PARTITION BY chat_id
                           ORDER BY mensajes_enviados DESC, alias COLLATE "binary") = 1
