-- The first barter request that took up each trade proposal while it was valid.
WITH p AS (SELECT DISTINCT ON (_id) _id, chat_id, remitente_alias, destinatario_alias, "timestamp" AS posted,
                  contenido.propuesta_comercio AS offer
           FROM messages WHERE contenido.propuesta_comercio IS NOT NULL),
q AS (SELECT DISTINCT ON (seq) * FROM game_requests WHERE tipo_solicitud = 'trueque'),
sides AS (SELECT seq, codigo_partida, fecha_solicitud AT TIME ZONE 'UTC' AS asked, id_pais_origen AS giver, id_pais_destino AS other,
                 recurso_origen AS given, recurso_destino AS gotten FROM q
          UNION ALL SELECT seq, codigo_partida, fecha_solicitud AT TIME ZONE 'UTC', id_pais_destino, id_pais_origen,
                 recurso_destino, recurso_origen FROM q),
seats AS (SELECT DISTINCT codigo_partida, alias, id_pais FROM memberships),
met AS (SELECT p._id, s.seq, p.offer.validez_turnos AS valid,
               (SELECT count(DISTINCT r.id_ronda) FROM rounds r WHERE r.codigo_partida = p.chat_id
                AND r.fecha_inicio AT TIME ZONE 'UTC' > p.posted AND r.fecha_inicio AT TIME ZONE 'UTC' <= s.asked) AS turnos
        FROM p JOIN seats m ON m.codigo_partida = p.chat_id AND m.alias = p.remitente_alias
        JOIN sides s ON s.codigo_partida = p.chat_id AND s.giver = m.id_pais AND s.asked >= p.posted
        LEFT JOIN seats d ON d.codigo_partida = p.chat_id AND d.alias = p.destinatario_alias
        WHERE list_contains(list_transform(p.offer.recursos_ofrecidos, lambda x: x.id_recurso), s.given)
          AND (coalesce(len(p.offer.recursos_solicitados), 0) = 0
               OR list_contains(list_transform(p.offer.recursos_solicitados, lambda x: x.id_recurso), s.gotten))
          AND (p.destinatario_alias IS NULL OR d.id_pais = s.other)),
first AS (SELECT _id, min(seq) AS seq, arg_min(turnos, seq) AS turnos FROM met WHERE valid IS NULL OR turnos < valid GROUP BY _id)
SELECT p._id, p.chat_id, p.remitente_alias, f.seq, f.turnos::BIGINT AS turnos FROM p LEFT JOIN first f USING (_id)
