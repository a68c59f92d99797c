-- One summary row per game.
WITH g AS (SELECT codigo_partida FROM countries UNION SELECT codigo_partida FROM rounds)
SELECT g.codigo_partida,
  (SELECT count(DISTINCT id_pais) FROM countries c WHERE c.codigo_partida = g.codigo_partida) AS paises,
  (SELECT count(DISTINCT id_pais) FROM countries c WHERE c.codigo_partida = g.codigo_partida AND estado = 'ACTIVO') AS activos,
  (SELECT count(DISTINCT id_pais) FROM countries c WHERE c.codigo_partida = g.codigo_partida AND estado = 'ELIMINADO') AS eliminados,
  (SELECT count(DISTINCT numero) FROM rounds r WHERE r.codigo_partida = g.codigo_partida) AS rondas,
  (SELECT max(numero) FROM rounds r WHERE r.codigo_partida = g.codigo_partida)::INTEGER AS ultima_ronda,
  (SELECT count(DISTINCT numero) FROM rounds r WHERE r.codigo_partida = g.codigo_partida AND numero > 0 AND numero % 10 = 0) AS checkpoints,
  (SELECT count(DISTINCT alias) FROM memberships m WHERE m.codigo_partida = g.codigo_partida) AS jugadores,
  (SELECT count(DISTINCT _id) FROM messages m WHERE m.chat_id = g.codigo_partida) AS mensajes
FROM g
