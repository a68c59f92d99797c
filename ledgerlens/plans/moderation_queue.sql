-- Active messages reported by at least two distinct users.
WITH m AS (SELECT DISTINCT ON (_id) * FROM messages WHERE estado = 'activo'),
s AS (SELECT _id, chat_id, remitente_alias,
             (SELECT count(DISTINCT x.por_alias) FROM unnest(interacciones.denuncias) AS t(x)) AS denunciantes,
             list_min([x.timestamp FOR x IN interacciones.denuncias]) AS primera_denuncia
      FROM m)
SELECT _id, chat_id, remitente_alias, coalesce(denunciantes, 0) AS denunciantes, primera_denuncia
FROM s WHERE coalesce(denunciantes, 0) >= 2
