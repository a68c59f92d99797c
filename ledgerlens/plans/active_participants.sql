-- Active participants of every chat, earliest join among active listings.
WITH p AS (SELECT _id AS chat_id, unnest(participantes) AS p FROM chats)
SELECT chat_id, p.alias AS alias, min(p.fecha_union) AS fecha_union
FROM p WHERE p.alias IS NOT NULL AND p.activo GROUP BY ALL
