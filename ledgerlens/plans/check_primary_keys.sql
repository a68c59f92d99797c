-- Key values held by two or more rows, with rows and distinct whole rows per key.
WITH k AS (
  SELECT 'resource_catalog' AS tabla, concat_ws('|', coalesce(id_recurso::VARCHAR, ''), coalesce(codigo_partida, '')) AS clave, to_json(x)::VARCHAR AS r FROM resource_catalog x
  UNION ALL SELECT 'rounds', concat_ws('|', coalesce(id_ronda::VARCHAR, ''), coalesce(codigo_partida, '')), to_json(x)::VARCHAR FROM rounds x
  UNION ALL SELECT 'countries', concat_ws('|', coalesce(id_pais::VARCHAR, ''), coalesce(codigo_partida, '')), to_json(x)::VARCHAR FROM countries x
  UNION ALL SELECT 'balances', concat_ws('|', coalesce(id_recurso::VARCHAR, ''), coalesce(id_pais::VARCHAR, ''), coalesce(codigo_partida, '')), to_json(x)::VARCHAR FROM balances x
  UNION ALL SELECT 'memberships', concat_ws('|', coalesce(alias, ''), coalesce(codigo_partida, '')), to_json(x)::VARCHAR FROM memberships x
  UNION ALL SELECT 'achievements', concat_ws('|', coalesce(id_logro::VARCHAR, ''), coalesce(id_pais::VARCHAR, ''), coalesce(codigo_partida, '')), to_json(x)::VARCHAR FROM achievements x
  UNION ALL SELECT 'transports', coalesce(id_medio_transporte::VARCHAR, ''), to_json(x)::VARCHAR FROM transports x
  UNION ALL SELECT 'resource_ledger', coalesce(id_consumo_registro::VARCHAR, ''), to_json(x)::VARCHAR FROM resource_ledger x
  UNION ALL SELECT 'game_requests', coalesce(seq::VARCHAR, ''), to_json(x)::VARCHAR FROM game_requests x
  UNION ALL SELECT 'messages', coalesce(_id, ''), to_json(x)::VARCHAR FROM messages x
  UNION ALL SELECT 'chats', coalesce(_id, ''), to_json(x)::VARCHAR FROM chats x)
SELECT tabla, clave, count(*) AS filas, count(DISTINCT r) AS distintas FROM k GROUP BY tabla, clave HAVING count(*) >= 2
