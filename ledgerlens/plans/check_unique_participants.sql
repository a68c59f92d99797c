-- Aliases listed more than once among a chat's participants.
WITH p AS (SELECT _id AS chat_id, unnest(participantes) AS p FROM chats)
SELECT chat_id, p.alias AS alias, count(*)::INTEGER AS n_listados
FROM p WHERE p.alias IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
