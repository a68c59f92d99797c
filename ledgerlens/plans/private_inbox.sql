-- First-half-of-2026 private inbox of the alias receiving the most private messages.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE tipo_mensaje = 'privado'),
top AS (SELECT destinatario_alias AS who FROM m WHERE destinatario_alias IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT _id, chat_id, "timestamp", remitente_alias, contenido.texto AS mensaje
FROM m, top
WHERE destinatario_alias = who AND "timestamp" >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-07-01 00:00:00+00'
