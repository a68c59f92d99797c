-- Per chat and reported sender: reports, reporters, reported and moderated messages, top reason.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE remitente_alias IS NOT NULL),
s AS (SELECT chat_id, remitente_alias,
             sum(coalesce(len(interacciones.denuncias), 0))::BIGINT AS denuncias,
             count(*) FILTER (WHERE coalesce(len(interacciones.denuncias), 0) > 0) AS mensajes_denunciados,
             count(*) FILTER (WHERE estado = 'moderado') AS moderados
      FROM m GROUP BY ALL),
r AS (SELECT chat_id, remitente_alias, unnest(interacciones.denuncias) AS d FROM m),
who AS (SELECT chat_id, remitente_alias, count(DISTINCT d.por_alias) AS denunciantes FROM r GROUP BY ALL),
why AS (SELECT chat_id, remitente_alias, d.motivo AS motivo, count(*) AS n FROM r
        WHERE d.motivo IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY chat_id, remitente_alias ORDER BY n DESC, motivo) = 1)
SELECT s.chat_id, s.remitente_alias, s.denuncias, coalesce(who.denunciantes, 0) AS denunciantes,
       s.mensajes_denunciados, s.moderados, why.motivo AS motivo_principal
FROM s LEFT JOIN who USING (chat_id, remitente_alias) LEFT JOIN why USING (chat_id, remitente_alias)
WHERE s.denuncias > 0
